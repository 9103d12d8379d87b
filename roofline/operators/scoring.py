"""Scoring requests, image payloads and batch scoring with a supplied model.

Request texts are built with column expressions. Scoring calls a user-supplied
model callable inside ``mapInPandas`` tasks, one request at a time with its
images, falling back to text only when the image call fails; replies are parsed
by the reply parser and the raw input and output are kept. Results should be
written out before they are reused, so a retried stage never calls the model
twice for a stored reply.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roofline.functions.shipping import ship_by_value
from roofline.operators.finder import parse_reply

ship_by_value(__name__)

MAX_IMAGES = 10
MAX_IMAGE_BYTES = 5 * 1024 * 1024


def _fmt(fmt: str, col: Column) -> Column:
    return F.format_string(fmt, col)


def scoring_requests(rentals: DataFrame, comparison: DataFrame, photo_counts: DataFrame) -> DataFrame:
    """The text sent to the model for each compared active rental, plus an audit copy."""
    r = rentals.select(
        "house_id", "community", "region", "biz_circle", "layout", "area", "rent_price", "rent_type",
        "orientation", "decoration", "floor_info",
    )
    c = comparison.drop("community")
    j = c.join(r, "house_id").join(photo_counts, "house_id", "left")

    def s(col: str) -> Column:
        return F.coalesce(F.col(col).cast("string"), F.lit(""))

    base = F.concat_ws(
        "\n",
        F.lit("房源信息："),
        F.concat(F.lit("- 小区: "), s("community")),
        F.concat(F.lit("- 区域: "), s("region"), F.lit(" · "), s("biz_circle")),
        F.concat(F.lit("- 户型: "), s("layout")),
        F.concat(F.lit("- 面积: "), s("area"), F.lit("㎡")),
        F.concat(F.lit("- 租金: "), s("rent_price"), F.lit("元/月")),
        F.concat(F.lit("- 租型: "), s("rent_type")),
        F.concat(F.lit("- 朝向: "), s("orientation")),
        F.concat(F.lit("- 装修: "), s("decoration")),
        F.concat(F.lit("- 楼层: "), s("floor_info")),
    )
    cmp_word = F.when(F.col("diff_pct") < 0, F.lit("低于均价")).otherwise(F.lit("高于均价"))
    market = F.when(
        F.col("diff_pct").isNotNull(),
        F.concat_ws(
            "\n",
            F.lit(""),
            F.lit("市场参考数据（同小区同户型）："),
            F.concat(F.lit("- 平均单价: "), _fmt("%.1f", F.col("avg_unit_price")), F.lit("元/㎡/月")),
            F.concat(F.lit("- 平均总价: "), _fmt("%.0f", F.col("avg_price")), F.lit("元/月")),
            F.concat(F.lit("- 平均面积: "), _fmt("%.1f", F.col("avg_area")), F.lit("㎡")),
            F.concat(F.lit("- 当前房源单价: "), _fmt("%.1f", F.col("rent_price") / F.col("area")), F.lit("元/㎡/月")),
            F.concat(F.lit("- 对比: "), cmp_word, _fmt("%.0f", F.abs("diff_pct")), F.lit("%")),
            F.concat(F.lit("- 参考样本: "), F.col("count").cast("string"), F.lit("套")),
        ),
    )
    commute = F.when(
        F.col("transit_minutes").isNotNull(),
        F.concat_ws(
            "\n", F.lit(""), F.lit("通勤信息（到19号线太平桥站）："),
            F.concat(F.lit("- 公交+步行: "), F.col("transit_minutes").cast("string"), F.lit("分钟")),
        ),
    )
    text = F.concat_ws("\n", base, market, commute)
    n = F.coalesce(F.col("photo_count"), F.lit(0)).cast("int")
    return j.select(
        "house_id", text.alias("request_text"), n.alias("photo_count"),
        F.concat(F.lit("[文字信息]\n"), text, F.lit("\n\n[照片] "), n.cast("string"), F.lit(" 张")).alias("raw_input"),
    )


def photo_payloads(candidates: DataFrame, files: DataFrame) -> DataFrame:
    """Each house's first ten photo paths, minus missing or oversized files, as base64 payloads.

    ``candidates`` has (house_id, paths). File sizes are checked from the file
    listing before any content is joined, so oversized files are never read.
    """
    first = candidates.select("house_id", F.posexplode(F.slice("paths", 1, MAX_IMAGES)).alias("pos", "path"))
    sizes = files.select("path", "length")
    ok = first.join(sizes, "path").where(F.col("length") <= MAX_IMAGE_BYTES)
    content = ok.join(files.select("path", "content"), "path")
    lower = F.lower("path")
    media = (
        F.when(lower.endswith(".png"), F.lit("image/png"))
        .when(lower.endswith(".webp"), F.lit("image/webp"))
        .otherwise(F.lit("image/jpeg"))
    )
    return content.select(
        "house_id", (F.col("pos") + 1).cast("int").alias("position"), "path", media.alias("media_type"),
        F.regexp_replace(F.base64("content"), r"[\r\n]", "").alias("data"),
    )


SCORED = T.StructType([
    T.StructField("house_id", T.StringType()),
    T.StructField("scores", T.MapType(T.StringType(), T.IntegerType())),
    T.StructField("summary", T.StringType()),
    T.StructField("raw_input", T.StringType()),
    T.StructField("raw_output", T.StringType()),
    T.StructField("with_images", T.BooleanType()),
    T.StructField("error", T.StringType()),
])

Model = Callable[[dict, list], str]


def score_listings(requests: DataFrame, payloads: DataFrame, model: Model, partitions: int | None = None) -> DataFrame:
    """Score each request with ``model(request_row, images)``; on failure retry text-only.

    Requests are hash-partitioned by house so the model calls spread over tasks;
    a house's images (at most ten) travel with its request.
    """
    imgs = payloads.groupBy("house_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "media_type", "data"))).alias("images")
    )
    rows = requests.join(imgs, "house_id", "left")
    if partitions:
        rows = rows.repartition(partitions, "house_id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for r in b.to_dict("records"):
                images = list(r.get("images") if r.get("images") is not None else [])
                raw, err, used = None, None, bool(images)
                try:
                    raw = model(r, images)
                except Exception as e:  # image call failed: fall back to text only
                    err = f"{type(e).__name__}: {e}"
                    used = False
                    if images:
                        try:
                            raw, err = model(r, []), None
                        except Exception as e2:
                            err = f"{type(e2).__name__}: {e2}"
                scores, summary = parse_reply(raw)
                out.append({
                    "house_id": r["house_id"], "scores": scores, "summary": summary,
                    "raw_input": r.get("raw_input"), "raw_output": raw, "with_images": used, "error": err,
                })
            yield pd.DataFrame(out, columns=[f.name for f in SCORED.fields])

    return rows.mapInPandas(run, SCORED)


def patch(table: DataFrame, patches: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    """Bulk update: rows of ``patches`` (key plus some of ``cols``) overwrite those
    columns by key, a NULL included; unpatched rows and columns keep their values."""
    p = patches.select(*key, *[F.col(c).alias(f"_p_{c}") for c in cols if c in patches.columns],
                       F.lit(True).alias("_hit")).dropDuplicates(key)
    j = table.join(p, key, "left")
    out = []
    for c in table.columns:
        if c in cols and f"_p_{c}" in j.columns:
            out.append(F.when(F.col("_hit"), F.col(f"_p_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)
