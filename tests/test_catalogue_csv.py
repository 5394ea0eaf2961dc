"""Typed loading of catalogue CSV lines, with made-up good and malformed lines."""

from decimal import Decimal as D

from crankset import schemas
from crankset.operators.dedup import dedup_products
from crankset.sources.catalogue_csv import feed_from_files, load_feed, loaded_feed, parse_feed
from tests import fixture_data

HEADER = '"product_id","brand","product_line","product_class","product_size","list_price","standard_cost"\r'

# Made-up export lines: quoting, doubled quotes, empty versus missing text, odd prices.
LINES = [
    HEADER,
    '1,Solex,Road,high,small,12.5,7\r',
    '2,"Dunmere, Hale and Pike","Road",low,medium,100,\r',
    '3,"","","",small,14.35,\r',
    '4,,Road ,medium,medium,1.05,0.99\r',
    '5,"Say ""Hi"" Cycles",Touring,low,large,9,8.10\r',
    '\r',
    '6,Trek,Road,low,medium,18.20\r',
    '7,Trek,Road,low,medium,1,204.00,544.72\r',
    'P8,Trek,Road,low,medium,18.20,10.00\r',
    '9,Trek,Road,low,medium,N/A,10.00\r',
    '10,Trek,Road,low,medium,12O.50,10.00\r',
    '11,Trek,Road,low,medium,1e3,10.00\r',
    '12,Trek,Road,low,medium,12.345,10.00\r',
    '13,Trek,Road,low,medium,12.34,$8.10\r',
    '14,Trek,Road,low,medium,99999999999.00,1.00\r',
    '99999999999999999999,Trek,Road,low,medium,1.00,1.00\r',
    '15,Tr"ek,Road,low,medium,1.00,1.00\r',
]


def _feed(spark, lines, name="export_1.csv"):
    rows = [(name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.PRODUCT_FEED)


def test_parse_feed_types_good_lines_and_quarantines_the_rest(spark):
    typed, quarantine = parse_feed(_feed(spark, LINES))
    got = {r.product_id: tuple(r)[3:] for r in typed.collect()}
    assert got == {
        1: ("Solex", "Road", "high", "small", D("12.50"), D("7.00")),
        2: ("Dunmere, Hale and Pike", "Road", "low", "medium", D("100.00"), None),
        3: ("", "", "", "small", D("14.35"), None),
        4: (None, "Road ", "medium", "medium", D("1.05"), D("0.99")),
        5: ('Say "Hi" Cycles', "Touring", "low", "large", D("9.00"), D("8.10")),
    }
    assert typed.schema == schemas.FEED_PRODUCT
    bad = {r.line_no: r.reason for r in quarantine.collect()}
    assert bad == {
        8: "field_count_or_quoting",
        9: "field_count_or_quoting",
        10: "product_id",
        11: "list_price",
        12: "list_price",
        13: "list_price",
        14: "list_price",
        15: "standard_cost",
        16: "list_price",
        17: "product_id",
        18: "field_count_or_quoting",
    }


def test_header_is_line_one_of_each_file(spark):
    feed = _feed(spark, LINES[:3], "a.csv").unionByName(_feed(spark, [LINES[1], HEADER], "b.csv"))
    typed, quarantine = parse_feed(feed)
    # Line 1 is skipped even when it holds data; a header text elsewhere is malformed.
    assert sorted((r.file_name, r.line_no) for r in typed.collect()) == [("a.csv", 2), ("a.csv", 3)]
    assert [(r.file_name, r.line_no) for r in quarantine.collect()] == [("b.csv", 2)]


def test_load_feed_writes_typed_rows_and_quarantine(spark, out_dir):
    typed = load_feed(spark, _feed(spark, LINES), out_dir)
    expected = parse_feed(_feed(spark, LINES))
    assert typed.schema == schemas.FEED_PRODUCT and typed.count() == 5
    for written, parsed in zip(loaded_feed(spark, out_dir), expected, strict=True):
        assert sorted(map(str, written.collect())) == sorted(map(str, parsed.collect()))


def test_csv_round_trip_through_files(spark, tmp_path):
    products = dedup_products(fixture_data.raw_tables(spark).products)
    folder = str(tmp_path / "csv")
    products.coalesce(1).write.option("header", True).option("lineSep", "\r\n").csv(folder)
    typed, quarantine = parse_feed(feed_from_files(spark, folder))
    assert quarantine.count() == 0
    back = sorted(tuple(r)[2:] for r in typed.collect())
    assert back == sorted(tuple(r) for r in products.collect())


def test_long_quoted_fields_and_line_ends(spark):
    # Made-up lines: very long quoted brands, and a carriage return too many.
    long_brand, quotes = "x, " * 17_000, '""' * 20_000
    lines = [f'1,"{long_brand}",Road,low,small,1,2\r', f'2,"{quotes}",Road,low,small,1,2\r', "3,Trek,Road,low,small,1.00,3.00\r\r"]
    feed = spark.createDataFrame([("f.csv", i + 2, line) for i, line in enumerate(lines)], schemas.PRODUCT_FEED)
    typed, quarantine = parse_feed(feed)
    assert {r.product_id: r.brand for r in typed.collect()} == {1: long_brand, 2: '"' * 20_000}
    assert [r.line_no for r in quarantine.collect()] == [4]
