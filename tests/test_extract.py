"""Page extraction: hand-written cards, round trips and crawl-health cases.

All pages here are made up for the test; they follow the list-page markup the
extractor reads (ul.pList cards with listCon / listX / jia blocks).
"""

import datetime as dt

import pytest

from roofline.operators import extract as ex
from roofline.schemas import LISTING_PAGES

SALE_CARD = """<li><div class="listCon">
  <h3 class="listTit"><a href="/ershoufang/{id}.html">示例两居</a></h3>
  <div class="listX">
    <p><i class="i_01"></i>{info}·<span class="mac_title">约2005年建成</span></p>
    <p><i class="i_02"></i>望京 <a href="/xiaoqu/77.html">示例小区</a></p>
    <p><i class="i_03"></i>2024-01-15</p>
    <div class="jia"><p class="redC"><strong>{price}</strong>万</p><p>{unit}元/m²</p></div>
  </div>
</div></li>"""

RENT_CARD = """<li><div class="listCon">
  <h2 class="listTit"><a href="/zufang/{id}.html">示例一居</a></h2>
  <div class="listX">
    <p><i class="i_01"></i>{info}</p>
    <p><i class="i_02"></i> <a href="/xiaoqu/88.html">租房小区</a> · 东坝</p>
    <p><i class="i_03"></i>无日期</p>
    <div class="jia"><p class="redC"><strong>{rent}</strong>元/月</p><p>出租方式：{kind}</p></div>
  </div>
</div></li>"""


def page(cards: str) -> str:
    return f'<html><body><div class="header"></div><ul class="pList">{cards}</ul></body></html>'


def pages_df(spark, rows):
    base = dict(run_id="sale-20240115-p00", kind="sale", region="朝阳区", community_id=None, house_id=None,
                page_num=1, final_url="https://example.test/list/", observed_at=dt.datetime(2024, 1, 15, 8),
                elapsed_ms=100.0)
    return spark.createDataFrame([{**base, **r} for r in rows], LISTING_PAGES)


def test_sale_card_fields(spark):
    html = page(SALE_CARD.format(id=1001, info="2室1厅·80.5平米·南北·中楼层/6层·精装", price="644", unit="80,000"))
    df = pages_df(spark, [dict(page_id=1, html=html)])
    p = ex.parsed_list_pages(df)
    rows = ex.sale_listings(ex.listing_attributes(ex.listing_cards(p))).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.house_id, r.layout, r.area, r.orientation, r.floor_info, r.decoration) == (
        "1001", "2室1厅", 80.5, "南北", "中楼层/6层", "精装")
    assert (r.build_year, r.biz_circle, r.community_id, r.price, r.unit_price) == (2005, "望京", "77", 644.0, 80000.0)
    assert r.update_time == dt.date(2024, 1, 15) and r.building_type == "未知"


def test_skipped_and_dropped_cards(spark):
    good = SALE_CARD.format(id=1, info="2室1厅·80平米·南·精装", price="500", unit="62,500")
    hidden = '<li style="display:none;">' + SALE_CARD.format(id=2, info="2室·80平米", price="1", unit="1")[4:]
    promoted = SALE_CARD.format(id=3, info="2室·80平米", price="1", unit="1").replace(
        '<div class="listX">', '<div class="tag-now"></div><div class="listX">')
    parking = SALE_CARD.format(id=4, info="车位·12平米", price="30", unit="25,000")
    no_area = SALE_CARD.format(id=5, info="2室1厅·南", price="300", unit="30,000")
    bad_price = SALE_CARD.format(id=6, info="2室1厅·70平米", price="面议", unit="30,000")
    html = page(good + hidden + promoted + parking + no_area + bad_price)
    p = ex.parsed_list_pages(pages_df(spark, [dict(page_id=1, html=html)]))
    cards = ex.listing_cards(p)
    # card_idx counts every li, skipped ones included
    assert sorted(r.card_idx for r in cards.collect()) == [0, 3, 4, 5]
    rows = ex.sale_listings(ex.listing_attributes(cards)).collect()
    assert [r.house_id for r in rows] == ["1"]


def test_rental_tokens_and_let_type(spark):
    html = page(
        RENT_CARD.format(id=11, info="1 室 1 厅·45㎡·南·北·地下室/6层", rent="4,200", kind="整租")
        + RENT_CARD.format(id=12, info="2室1厅·60平米·南", rent="3,000", kind="合租")
    )
    p = ex.parsed_list_pages(pages_df(spark, [dict(page_id=7, html=html, kind="rent", run_id="rent-20240115-p00")]))
    rows = {r.house_id: r for r in ex.rent_listings(ex.listing_attributes(ex.listing_cards(p))).collect()}
    a = rows["11"]
    assert (a.layout, a.area, a.orientation, a.floor_info, a.rent_price, a.rent_type) == (
        "1室1厅", 45.0, "北", "地下室/6层", 4200.0, "整租")
    assert rows["12"].rent_type == "合租"
    # blank bare text before the link: the neighbourhood is the text before the first ·
    assert a.biz_circle == "租房小区"
    assert a.record_date == dt.date(2024, 1, 15)


def test_round_trip_rendered_rows(spark):
    """Render known rows as cards, extract them, and get the same rows back."""
    known = [
        ("2001", "3室2厅", 101.25, "南北", "高楼层/18层", "简装", 880.0, 86914.0),
        ("2002", "1室0厅", 38.0, "东", "低楼层/6层", "毛坯", 300.0, 78947.0),
        ("2003", "2室1厅", 66.6, "西南", "中楼层/9层", "豪装", 512.0, 76876.0),
    ]
    cards = "".join(
        SALE_CARD.format(id=h, info=f"{lay}·{area}平米·{ori}·{fl}·{deco}", price=int(p), unit=f"{int(u):,}")
        for h, lay, area, ori, fl, deco, p, u in known
    )
    p = ex.parsed_list_pages(pages_df(spark, [dict(page_id=3, html=page(cards))]))
    got = sorted(
        (r.house_id, r.layout, r.area, r.orientation, r.floor_info, r.decoration, r.price, r.unit_price)
        for r in ex.sale_listings(ex.listing_attributes(ex.listing_cards(p))).collect()
    )
    assert got == sorted(known)


@pytest.mark.parametrize(
    "pattern,reason",
    [("SNNN", "completed"), ("SXNNN", "suspicious_pages"), ("SNN", "failed_or_interrupted")],
)
def test_crawl_completeness(spark, pattern, reason):
    label = {"S": "success", "N": "no_data", "X": "suspicious"}
    rows = [("r1", "sale", "东城区", i + 1, label[c], 5 if c == "S" else 0) for i, c in enumerate(pattern)]
    outcomes = spark.createDataFrame(rows, "run_id string, kind string, region string, page_num int, outcome string, listings int")
    r = ex.crawl_completeness(outcomes).collect()[0]
    assert r.reason == reason
    assert r.ok == (reason == "completed")


def test_page_outcomes(spark):
    login = dict(page_id=1, html=page(""), final_url="https://example.test/user/login?next=1")
    challenge = dict(page_id=2, html="<html><body>点击页面或移动鼠标</body></html>")
    empty = dict(page_id=3, html='<html><body><div class="n_no_data">暂无</div></body></html>')
    unknown = dict(page_id=4, html="<html><body><p>?</p></body></html>")
    ok = dict(page_id=5, html=page(SALE_CARD.format(id=9, info="2室·50平米", price="100", unit="20,000")))
    listless = dict(page_id=6, html=page(""))
    p = ex.parsed_list_pages(pages_df(spark, [login, challenge, empty, unknown, ok, listless]))
    rows = ex.sale_listings(ex.listing_attributes(ex.listing_cards(p)))
    got = {r.page_id: (r.outcome, r.listings) for r in ex.page_outcomes(p, rows).collect()}
    assert got == {1: ("suspicious", 0), 2: ("suspicious", 0), 3: ("no_data", 0), 4: ("suspicious", 0),
                   5: ("success", 1), 6: ("no_data", 0)}


def test_detail_photos_and_facts(spark):
    body_text = "描述" * 60
    html = (
        "<html><body><div class='big-slide'>"
        "<img src=' https://img.test/a/FloorPlan_1.png ' alt='图'><img src='' alt='x'>"
        "<img src='https://img.test/a/2.jpg' alt='主卧'><img src='https://img.test/a/2.jpg' alt='重复'>"
        "<img src='https://img.test/a/3.jpg' alt='客厅'></div>"
        "<div class='detail-main'><ul><li>冰箱</li><li>暖气：集中供暖</li><li></li>"
        f"<li>{'长' * 20}</li></ul></div><div class='infocontent'><p>{body_text}</p></div></body></html>"
    )
    df = pages_df(spark, [dict(page_id=9, html=html, kind="detail", house_id="h1", page_num=None)])
    parsed = ex.parsed_detail_pages(df)
    photos = [(r.photo_idx, r.photo_url, r.room_type) for r in ex.detail_photos(parsed).orderBy("photo_idx").collect()]
    assert photos == [
        (1, "https://img.test/a/FloorPlan_1.png", "floor_plan"),
        (2, "https://img.test/a/2.jpg", "bedroom"),
        (3, "https://img.test/a/3.jpg", "living_room"),
    ]
    facts = ex.detail_facts(parsed).collect()[0]
    assert facts.facilities == ["冰箱"] and facts.description == body_text


def test_stub_detail_page_yields_nothing(spark):
    df = pages_df(spark, [dict(page_id=9, html="<html><body>短</body></html>", kind="detail", house_id="h1")])
    assert ex.parsed_detail_pages(df).count() == 0


def test_community_scan_stops_at_page_adding_nothing(spark):
    def cp(num, ids):
        cards = "".join(RENT_CARD.format(id=i, info="1室1厅·40平米·南", rent="0", kind="整租") for i in ids)
        return dict(page_id=num, html=page(cards), kind="community", community_id="c1", page_num=num,
                    run_id="estate-20240115-p00", region=None)
    pages = pages_df(spark, [cp(1, [1, 2]), cp(2, [2]), cp(3, [3])])
    p = ex.parsed_list_pages(pages)
    got = sorted(r.house_id for r in ex.community_listings(ex.listing_attributes(ex.listing_cards(p)), pages).collect())
    assert got == ["1", "2"]


def test_a_large_batch_of_pages_is_parsed_in_small_ones(spark):
    """A task holds the parse of few pages, however many come at once."""
    html = page(SALE_CARD.format(id=5, info="2室1厅·80平米", price=300, unit=37500))
    pages = pages_df(spark, [dict(page_id=k, html=html) for k in range(170)]).select(*ex.LIST_META, "html").toArrow()
    parsed = list(ex._list_pages_udf(iter(pages.combine_chunks().to_batches())))
    assert max(len(b) for b in parsed) <= ex.PAGES_AT_ONCE
    assert [k for b in parsed for k in b["page_id"].to_pylist()] == list(range(170))
    assert all(len(cards) == 1 for b in parsed for cards in b["cards"].to_pylist())
