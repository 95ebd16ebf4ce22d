"""Landed responses: what counts as JSON and as a price."""

from pyspark.sql import functions as F

from fundlake.functions.numbers import parse_decimal
from fundlake.operators.history import payload_rejects

# Bodies made up for the test.
PRICES = '{"data":{"nav_groups":[{"historical_records":[{"date":"2026-12-01","nav":"12.5"}]}]}'
BODIES = {1: PRICES + "}", 2: PRICES + ',"x":1,"x":2}', 3: PRICES, 4: PRICES + "} tail", 5: None, 6: "{}", 7: PRICES + "}}", 8: PRICES + "}]",
          9: PRICES + '},"x":1', 10: PRICES + "},{}", 11: "", 12: "null", 13: PRICES.replace("12.5", "-").replace("01", "31", 1) + "}"}


def _payloads(spark):
    rows = spark.createDataFrame(list(BODIES.items()), "payload_id bigint, body string")
    day = F.lit("2026-12-01").cast("date")
    return rows.withColumns({"scheme_code": F.lit("1"), "from_date": day, "to_date": day, "fetched_at": F.lit("2026-12-02").cast("timestamp_ntz")})


def test_reasons_of_responses_without_prices(spark):
    found = {r.payload_id: (r.record_pos, r.reason) for r in payload_rejects(_payloads(spark)).collect()}
    assert found == {**dict.fromkeys((3, 4, 7, 8, 9, 10, 11), (None, "bad_json")), 5: (None, "no_body"), **dict.fromkeys((6, 12), (None, "no_records")),
                     13: (0, "bad_nav")}


def test_a_trailing_line_break_is_not_part_of_a_number(spark):
    texts = spark.createDataFrame([("12.5",), ("12.5\n",)], "t string")
    assert [r[0] for r in texts.select(parse_decimal("t")).collect()] == [12.5, None]
