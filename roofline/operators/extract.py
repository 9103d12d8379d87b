"""Stored crawl pages → listing cards, typed observations, page outcomes and detail facts.

Only the HTML-to-text step runs in Python: each page is parsed once inside
``mapInArrow`` into raw text fields (one array of cards per list page, or the
image, facility and description texts of a detail page). Every field rule after
that (token classes, numbers, dates, filters, crawl streaks) is a Spark column
expression, so it stays in whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roofline.functions.columns import date_from_run_id, strip
from roofline.functions.html import Node, parse
from roofline.functions.shipping import ship_by_value
from roofline.operators import ingest as ing
from roofline.schemas import LISTING_PAGES

ship_by_value("roofline.functions.html", __name__)

S = T.StringType()

CARD_FIELDS = (
    "house_id", "title", "info_text", "circle_text", "position_text", "community",
    "community_href", "update_text", "year_text", "price_text", "unit_text", "jia_text",
    "strong_text", "after_circle_mark",
)
CARD_TYPE = T.StructType(
    [T.StructField("card_idx", T.IntegerType())] + [T.StructField(f, S) for f in CARD_FIELDS]
)
# Page metadata carried through the parse, so no join back to the pages is needed.
LIST_META = ("page_id", "run_id", "kind", "region", "community_id", "page_num", "final_url", "observed_at")
DETAIL_META = ("page_id", "house_id", "observed_at")
_META_TYPES = {f.name: f.dataType for f in LISTING_PAGES.fields}

LIST_PAGE_SCHEMA = T.StructType(
    [T.StructField(c, _META_TYPES[c]) for c in LIST_META]
    + [
        T.StructField("has_list", T.BooleanType()),
        T.StructField("challenge", T.BooleanType()),
        T.StructField("no_data_marker", T.BooleanType()),
        T.StructField("cards", T.ArrayType(CARD_TYPE)),
    ]
)
IMG_TYPE = T.StructType([T.StructField("src", S), T.StructField("alt", S)])
DETAIL_SCHEMA = T.StructType(
    [T.StructField(c, _META_TYPES[c]) for c in DETAIL_META]
    + [
        T.StructField("body_len", T.IntegerType()),
        T.StructField("big_imgs", T.ArrayType(IMG_TYPE)),
        T.StructField("small_imgs", T.ArrayType(IMG_TYPE)),
        T.StructField("facility_texts", T.ArrayType(S)),
        T.StructField("description_text", S),
    ]
)

SALE_HREF = re.compile(r"/ershoufang/(\d+).html")
RENT_HREF = re.compile(r"/zufang/(\d+)\.html")
CHALLENGE_TEXT = "点击页面或移动鼠标"  # text of the crawler's bot-check page
PAGES_AT_ONCE = 50  # pages whose parse a task holds
NO_DATA_CLASSES = ("n_no_data", "no-result", "empty-tip")


# ---- per-page Python helpers (run inside tasks) ------------------------------
def _card(li: Node, idx: int, kind: str) -> dict | None:
    if li.attrs.get("style") == "display:none;" or li.find("div", "tag-now"):
        return None
    lc = li.find("div", "listCon")
    if lc is None:
        return None
    head = lc.find("h3", "listTit") if kind == "sale" else lc.find(("h2", "h3"), "listTit")
    link = head.find("a") if head is not None else None
    if link is None:
        return None
    m = (SALE_HREF if kind == "sale" else RENT_HREF).search(link.attrs.get("href", ""))
    lx = lc.find("div", "listX")
    if m is None or lx is None:
        return None
    info = next(
        (p for p in lx.find_all("p") if (s := p.only_string()) is not None and "室" in s), None
    )
    if info is None:
        i01 = lx.find("i", "i_01")
        info = i01.find_parent("p") if i01 is not None else None
    jia = lx.find("div", "jia")
    if info is None or jia is None:
        return None
    circle = position = community = href = after = None
    i02 = lx.find("i", "i_02")
    pos_p = i02.find_parent("p") if i02 is not None else None
    if pos_p is not None:
        position = pos_p.text()
        a = pos_p.find("a")
        if a is not None:
            community, href = a.text(), a.attrs.get("href", "")
        sibs = i02.parent.children
        bare = []
        after = "something" if i02 is not sibs[-1] else None
        for c in sibs[sibs.index(i02) + 1:]:
            if isinstance(c, Node):
                if c.tag == "a":
                    break
                continue
            bare.append(c)
        circle = "".join(bare)
    i03 = lx.find("i", "i_03")
    upd_p = i03.find_parent("p") if i03 is not None else None
    year = info.find("span", "mac_title")
    red = jia.find("p", "redC")
    ps = list(jia.find_all("p"))
    strong = jia.find("strong")
    return {
        "card_idx": idx,
        "house_id": m.group(1),
        "title": link.text(),
        "info_text": info.text(),
        "circle_text": circle,
        "position_text": position,
        "community": community,
        "community_href": href,
        "update_text": upd_p.text() if upd_p is not None else None,
        "year_text": year.text() if year is not None else None,
        "price_text": red.text() if red is not None else None,
        "unit_text": ps[1].text() if len(ps) >= 2 else None,
        "jia_text": jia.text(),
        "strong_text": strong.text() if strong is not None else None,
        "after_circle_mark": after,
    }


def parse_list_page(kind: str, html: str | None) -> dict:
    """One list page → page flags and its usable cards (card_idx counts every ``li``)."""
    root = parse(html)
    ul = root.find("ul", "pList")
    cards = []
    if ul is not None:
        for idx, li in enumerate(ul.child_elements("li")):
            c = _card(li, idx, kind)
            if c is not None:
                cards.append(c)
    return {
        "has_list": ul is not None,
        "challenge": CHALLENGE_TEXT in root.raw_text(),
        "no_data_marker": any(root.find(None, c) is not None for c in NO_DATA_CLASSES),
        "cards": cards,
    }


def _imgs(div: Node | None) -> list[dict]:
    if div is None:
        return []
    return [
        {"src": (i.attrs.get("src") or "").strip(), "alt": i.attrs.get("alt") or ""}
        for i in div.find_all("img")
    ]


def parse_detail_page(html: str | None) -> dict:
    """One detail page → body length, image lists, facility texts and description."""
    root = parse(html)
    body = root.find("body") or root
    main = root.find("div", "detail-main")
    info = root.find("div", "infocontent")
    return {
        "body_len": len(body.raw_text().strip()),
        "big_imgs": _imgs(root.find("div", "big-slide")),
        "small_imgs": _imgs(root.find("div", "small-con")),
        "facility_texts": [li.text() for li in main.find_all("li")] if main is not None else [],
        "description_text": info.text() if info is not None else None,
    }


def _few_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same pages, few at a time: a parse takes many times the memory of its page."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def _list_pages_udf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _few_pages(batches):
        d = batch.to_pydict()
        rows = [
            {**{c: d[c][i] for c in LIST_META}, **parse_list_page(d["kind"][i], d["html"][i])}
            for i in range(batch.num_rows)
        ]
        yield pa.RecordBatch.from_pylist(rows, schema=_arrow(LIST_PAGE_SCHEMA))


def _detail_pages_udf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _few_pages(batches):
        d = batch.to_pydict()
        rows = [
            {**{c: d[c][i] for c in DETAIL_META}, **parse_detail_page(d["html"][i])}
            for i in range(batch.num_rows)
        ]
        yield pa.RecordBatch.from_pylist(rows, schema=_arrow(DETAIL_SCHEMA))


def _arrow(schema: T.StructType) -> pa.Schema:
    def conv(t: T.DataType) -> pa.DataType:
        if isinstance(t, T.StructType):
            return pa.struct([pa.field(f.name, conv(f.dataType)) for f in t.fields])
        if isinstance(t, T.ArrayType):
            return pa.list_(conv(t.elementType))
        return {
            T.StringType: pa.string(), T.LongType: pa.int64(), T.IntegerType: pa.int32(),
            T.BooleanType: pa.bool_(), T.DoubleType: pa.float64(), T.TimestampNTZType: pa.timestamp("us"),
        }[type(t)]

    return pa.schema([pa.field(f.name, conv(f.dataType)) for f in schema.fields])


# ---- Spark-side jobs ---------------------------------------------------------
def parsed_list_pages(pages: DataFrame, kinds: tuple[str, ...] = ("sale", "rent", "community")) -> DataFrame:
    """Page metadata joined with its parse (flags and cards), one row per list page."""
    lp = pages.where(F.col("kind").isin(*kinds))
    return lp.select(*LIST_META, "html").mapInArrow(_list_pages_udf, LIST_PAGE_SCHEMA)


def listing_cards(parsed: DataFrame) -> DataFrame:
    """One row of raw text fields per usable card."""
    return parsed.select(
        "page_id", "kind", "region", "run_id", "community_id", "page_num", "observed_at",
        F.explode("cards").alias("c"),
    ).select(
        "page_id", "kind", "region", "run_id", F.col("community_id").alias("page_community_id"),
        "page_num", "observed_at", "c.*",
    )


def _digits(col: Column) -> Column:
    """Full-width digits to ASCII, so numbers in either width read the same."""
    return F.translate(col, "０１２３４５６７８９．", "0123456789.")


def _last_of(tokens: Column, cls: str) -> Column:
    return F.try_element_at(F.filter(tokens, lambda t: t["cls"] == cls), F.lit(-1))["tok"]


def listing_attributes(cards: DataFrame) -> DataFrame:
    """Card text → layout, area, orientation, floor, finish, year, circle, estate, update date.

    Tokens of the info text (split on ·, stripped) each take the first class they
    fit; the last token of a class wins. Cards with a parking token are dropped.
    """
    rent = F.col("kind") != "sale"
    toks = F.transform(F.split(F.col("info_text"), "·"), lambda t: strip(t))

    def cls(t: Column) -> Column:
        return (
        F.when(
            (t.contains("室") & ~t.contains("地下"))
            | (t.contains("房间") & ~(rent & t.contains("地下"))),
            F.lit("layout"),
        )
        .when(t.contains("平米") | (rent & t.contains("㎡")), F.lit("area"))
        .when(t.rlike("[东南西北]"), F.lit("orientation"))
        .when(t.contains("层"), F.lit("floor"))
        .when(t.rlike("精装|简装|毛坯|豪装|中装"), F.lit("decoration"))
        )

    classed = F.transform(toks, lambda t: F.struct(t.alias("tok"), cls(t).alias("cls")))
    area_toks = F.filter(
        classed, lambda x: (x["cls"] == "area") & _digits(x["tok"]).rlike(r"[0-9]")
    )
    area_tok = F.try_element_at(area_toks, F.lit(-1))["tok"]
    layout = _last_of(classed, "layout")
    layout = F.when(rent, F.regexp_replace(layout, " ", "")).otherwise(layout)
    circle = strip(F.col("circle_text"))
    pos_head = F.when(
        F.col("position_text").contains("·"), strip(F.split(F.col("position_text"), "·")[0])
    )
    upd = F.regexp_extract(F.col("update_text"), r"(\d{4}-\d{2}-\d{2})", 1)
    year = F.regexp_extract(_digits(F.coalesce("year_text", F.lit(""))), r"约([0-9]{4})年建成", 1)
    out = cards.where(~F.exists(toks, lambda t: t.contains("车位"))).select(
        "*",
        F.coalesce(layout, F.lit("未知")).alias("layout"),
        F.regexp_extract(_digits(area_tok), r"([0-9]+\.?[0-9]*)", 1).cast("double").alias("area"),
        F.coalesce(_last_of(classed, "orientation"), F.lit("未知")).alias("orientation"),
        F.coalesce(_last_of(classed, "floor"), F.lit("未知")).alias("floor_info"),
        F.coalesce(_last_of(classed, "decoration"), F.lit("未知")).alias("decoration"),
        F.when((F.col("kind") == "sale") & (year != ""), year.cast("int")).alias("build_year"),
        F.when(F.col("after_circle_mark").isNull(), F.lit("未知"))
        .when(circle != "", circle)
        .otherwise(F.coalesce(pos_head, F.lit("")))
        .alias("biz_circle"),
        F.when(
            F.regexp_extract(F.coalesce("community_href", F.lit("")), r"/xiaoqu/(\d+)\.html", 1) != "",
            F.regexp_extract(F.col("community_href"), r"/xiaoqu/(\d+)\.html", 1),
        ).alias("community_id"),
        F.coalesce(upd.try_cast("date"), F.to_date("observed_at")).alias("update_date"),
        F.col("info_text").alias("address_raw"),
    )
    return out


ATTRIBUTE_COLUMNS = (
    "page_id", "card_idx", "house_id", "layout", "area", "orientation", "floor_info",
    "decoration", "build_year", "biz_circle", "community", "community_id", "update_date",
    "address_raw",
)


def _number(text: Column, drop: list[str]) -> Column:
    """Text with the given fragments removed, read as a decimal number; else 0."""
    t = text
    for frag in drop:
        t = F.replace(t, F.lit(frag), F.lit(""))
    t = strip(_digits(t))
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), t.cast("double")).otherwise(F.lit(0.0))


def sale_listings(attrs: DataFrame) -> DataFrame:
    """Typed sale observations from sale list pages; area, price and unit price all > 0."""
    rows = attrs.where(
        (F.col("kind") == "sale") & F.col("price_text").isNotNull() & F.col("unit_text").isNotNull()
    ).select(
        "*",
        _number(F.col("price_text"), ["万"]).alias("price"),
        _number(F.col("unit_text"), ["元/m²", ","]).alias("unit_price"),
    )
    return rows.where((F.col("area") > 0) & (F.col("price") > 0) & (F.col("unit_price") > 0)).select(
        "page_id", "card_idx", "run_id", date_from_run_id(F.col("run_id")).alias("record_date"),
        "house_id", "title", "region", "biz_circle", "community", "community_id", "layout",
        "area", "price", "unit_price", "orientation", "decoration", "floor_info",
        F.lit("未知").alias("building_type"), "build_year", "address_raw",
        F.col("update_date").alias("update_time"),
    )


SHARED_LET = "合租"


def _rent_fields(attrs: DataFrame) -> DataFrame:
    strong = F.regexp_replace(strip(F.coalesce("strong_text", F.lit(""))), ",", "")
    strong_ok = _digits(strong).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")
    per_month = F.regexp_extract(_digits(F.coalesce("jia_text", F.lit(""))), r"([0-9]+)\s*元/月", 1)
    rent = (
        F.when(F.col("strong_text").isNotNull() & strong_ok, _digits(strong).cast("double"))
        .when(per_month != "", per_month.cast("double"))
    )
    after = F.regexp_extract(F.coalesce("jia_text", F.lit("")), r"出租方式[：:]\s*(.+)", 1)
    rtype = F.when(after.contains("合"), F.lit(SHARED_LET)).otherwise(F.lit(ing.WHOLE_FLAT))
    return attrs.select("*", rent.alias("rent_price"), rtype.alias("rent_type"))


def rent_listings(attrs: DataFrame) -> DataFrame:
    """Typed rent observations from rent list pages; area and rent both > 0."""
    rows = _rent_fields(attrs.where(F.col("kind") == "rent"))
    return rows.where((F.col("area") > 0) & (F.col("rent_price") > 0)).select(
        "page_id", "card_idx", "run_id", date_from_run_id(F.col("run_id")).alias("record_date"),
        "house_id", "community_id", "title", "region", "biz_circle", "community", "layout",
        "area", "rent_price", "rent_type", "orientation", "decoration", "floor_info",
    )


def community_listings(attrs: DataFrame, pages: DataFrame, max_pages: int = 5) -> DataFrame:
    """Rentals on each estate's own pages: first copy of each id, stopping at a page adding none.

    Rent rules apply except that a written rent of 0 is kept and the neighbourhood is unknown.
    Only pages 1 to ``max_pages`` are read; the first page (cards or not) that adds no
    new id ends the scan of that estate.
    """
    rows = _rent_fields(attrs.where(F.col("kind") == "community")).where(
        (F.col("area") > 0) & F.col("rent_price").isNotNull() & F.col("page_num").between(1, max_pages)
    )
    key = ["page_community_id", "house_id"]
    first = (
        rows.groupBy(*key)
        .agg(F.min_by(F.struct("*"), F.struct("page_num", "card_idx")).alias("r"))
        .select("r.*")
    )
    new_per_page = first.groupBy("page_community_id", "page_num").agg(F.count(F.lit(1)).alias("_new"))
    scanned = (
        pages.where((F.col("kind") == "community") & F.col("page_num").between(1, max_pages))
        .select(F.col("community_id").alias("page_community_id"), "page_num")
        .distinct()
        .join(new_per_page, ["page_community_id", "page_num"], "left")
    )
    stop = scanned.groupBy("page_community_id").agg(
        F.min(F.when(F.coalesce("_new", F.lit(0)) == 0, F.col("page_num"))).alias("_stop")
    )
    kept = first.join(stop, "page_community_id", "left").where(
        F.col("_stop").isNull() | (F.col("page_num") < F.col("_stop"))
    )
    return kept.select(
        F.col("page_community_id").alias("community_id"), "house_id", "page_num", "title",
        "community", "layout", "area", "rent_price", "rent_type", "orientation", "decoration",
        "floor_info", F.lit("未知").alias("biz_circle"),
    )


def page_outcomes(parsed: DataFrame, listing_rows: DataFrame) -> DataFrame:
    """Label each sale or rent list page success, no_data or suspicious."""
    counts = listing_rows.groupBy("page_id").agg(F.count(F.lit(1)).cast("int").alias("_n"))
    p = parsed.where(F.col("kind").isin("sale", "rent")).join(counts, "page_id", "left")
    n = F.coalesce("_n", F.lit(0))
    outcome = (
        F.when(F.col("final_url").contains("/user/login"), F.lit("suspicious"))
        .when(F.col("challenge") & ~F.col("has_list"), F.lit("suspicious"))
        .when(~F.col("has_list") & F.col("no_data_marker"), F.lit("no_data"))
        .when(~F.col("has_list"), F.lit("suspicious"))
        .when(n > 0, F.lit("success"))
        .otherwise(F.lit("no_data"))
    )
    return p.select(
        "page_id", "run_id", "kind", "region", "page_num", outcome.alias("outcome"),
        F.when(outcome == "success", n).otherwise(F.lit(0)).alias("listings"),
    )


def crawl_completeness(outcomes: DataFrame, streak: int = 3, page_cap: int = 2000) -> DataFrame:
    """Per crawl run and region: finished after ``streak`` consecutive no_data pages.

    One window per (run, region), bounded by the page cap, finds the stop page.
    """
    keys = ["run_id", "region"]
    o = outcomes.where(F.col("page_num") <= page_cap)
    w = Window.partitionBy(*keys).orderBy("page_num").rowsBetween(-(streak - 1), 0)
    nd = (F.col("outcome") == "no_data").cast("int")
    marked = o.withColumn(
        "_ends", (F.sum(nd).over(w) == streak) & (F.count(F.lit(1)).over(w) == streak)
    )
    stop = marked.groupBy(*keys).agg(F.min(F.when(F.col("_ends"), F.col("page_num"))).alias("_stop"))
    counted = marked.join(stop, keys).where(F.col("_stop").isNull() | (F.col("page_num") <= F.col("_stop")))
    agg = counted.groupBy(*keys).agg(
        F.max(F.col("_stop").isNotNull()).alias("finished"),
        F.max((F.col("outcome") == "suspicious").cast("int")).alias("_susp"),
        F.count(F.lit(1)).cast("int").alias("pages"),
        F.sum("listings").cast("long").alias("listings"),
    )
    ok = F.col("finished") & (F.col("_susp") == 0)
    return agg.select(
        *keys, "finished", ok.alias("ok"),
        F.when(ok, F.lit("completed"))
        .when(F.col("_susp") > 0, F.lit("suspicious_pages"))
        .otherwise(F.lit("failed_or_interrupted"))
        .alias("reason"),
        "pages", "listings",
    )


def parsed_detail_pages(pages: DataFrame, min_body: int = 100) -> DataFrame:
    """Detail pages with their parse; pages whose stripped body text is shorter than
    ``min_body`` characters (stubs, blocked pages) yield nothing."""
    dp = pages.where(F.col("kind") == "detail")
    parsed = dp.select(*DETAIL_META, "html").mapInArrow(_detail_pages_udf, DETAIL_SCHEMA)
    return parsed.where(F.col("body_len") >= min_body)


def latest_detail(parsed: DataFrame) -> DataFrame:
    """Per house, its latest usable detail page (by observed_at, then page_id)."""
    return (
        parsed.groupBy("house_id")
        .agg(F.max_by(F.struct("*"), F.struct("observed_at", "page_id")).alias("p"))
        .select("p.*")
    )


def room_type(url: Column, alt: Column) -> Column:
    """Room type from a photo's URL and alt text; the first matching rule wins."""
    return (
        F.when(F.lower(url).contains("floorplan") | alt.contains("户型"), F.lit("floor_plan"))
        .when(alt.rlike("卧室|床|主卧|次卧"), F.lit("bedroom"))
        .when(alt.contains("厅"), F.lit("living_room"))
        .when(alt.contains("厨"), F.lit("kitchen"))
        .when(alt.rlike("卫生间|洗手间|浴室"), F.lit("bathroom"))
        .when(alt.contains("阳台"), F.lit("balcony"))
        .when(alt.rlike("外景|小区"), F.lit("exterior"))
        .otherwise(F.lit("other"))
    )


def page_photos(parsed: DataFrame) -> DataFrame:
    """Ordered distinct photos of each parsed detail page (page_id, photo_idx from 1)."""
    def nonempty(arr: Column) -> Column:
        return F.filter(arr, lambda x: x["src"] != "")

    imgs = F.when(F.size(nonempty(F.col("big_imgs"))) > 0, nonempty(F.col("big_imgs"))).otherwise(
        nonempty(F.col("small_imgs"))
    )
    distinct_srcs = F.array_distinct(F.transform(imgs, lambda x: x["src"]))
    photos = F.transform(
        distinct_srcs,
        lambda s: F.struct(
            s.alias("photo_url"), F.filter(imgs, lambda x: x["src"] == s)[0]["alt"].alias("alt")
        ),
    )
    return parsed.select(
        "page_id", "house_id", "observed_at", F.posexplode(photos).alias("pos", "p")
    ).select(
        "page_id", "house_id", "observed_at", (F.col("pos") + 1).cast("int").alias("photo_idx"),
        F.col("p.photo_url").alias("photo_url"),
        room_type(F.col("p.photo_url"), F.col("p.alt")).alias("room_type"),
        F.col("p.alt").alias("alt"),
    )


def detail_photos(parsed: DataFrame) -> DataFrame:
    """Photos of each house's latest usable detail page, classified by room type."""
    return page_photos(latest_detail(parsed)).select(
        "house_id", "photo_idx", "photo_url", "room_type", "alt"
    )


def detail_facts(parsed: DataFrame, max_desc: int = 1000) -> DataFrame:
    """Facilities (short li texts without a colon) and the description of each house."""
    facilities = F.filter(
        F.col("facility_texts"),
        lambda t: (F.length(t) >= 1) & (F.length(t) <= 19) & ~t.contains(":") & ~t.contains("："),
    )
    return latest_detail(parsed).select(
        "house_id", facilities.alias("facilities"),
        F.coalesce(F.substring("description_text", 1, max_desc), F.lit("")).alias("description"),
    )


def replace_photos(parsed: DataFrame) -> DataFrame:
    """Final photo set per house: the latest detail page that has at least one photo wins,
    since each such page replaces the whole set and a page without photos changes nothing."""
    photos = page_photos(parsed)
    winner = photos.groupBy("house_id").agg(
        F.max_by("page_id", F.struct("observed_at", "page_id")).alias("page_id")
    )
    return photos.join(winner, ["house_id", "page_id"]).select(
        "house_id", "photo_idx", "photo_url", F.coalesce("room_type", F.lit("other")).alias("room_type")
    )
