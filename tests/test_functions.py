import re
from contextlib import suppress
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import col

from starloom.functions.dates import (
    calendar_attributes,
    iso_year,
    ceil_to_epoch_day,
    week_start,
)
from starloom.functions.parsing import parse_date, parse_int, parse_money
from starloom.functions.text import (
    truncate_text,
    folded,
    match_key,
    phone_key,
    trimmed,
    words,
)
from tests.support import make_df, utc

# The malformed strings are synthetic test data.
CASES = {
    "money": (
        parse_money,
        {
            "12.5": Decimal("12.50"),
            "+007": Decimal("7.00"),
            "-1.005": Decimal("-1.01"),
            "99999999.994": Decimal("99999999.99"),
            "0." + "4" * 60: Decimal("0.44"),
            "0" * 60 + "1": Decimal("1.00"),
            **dict.fromkeys(["99999999.995", "9" * 60]),
            **dict.fromkeys(["1e3", ".5", "5.", "1\n", "\t1", "１", "NaN"]),
        },
    ),
    "int": (
        parse_int,
        {
            "+2": 2,
            "-2147483648": -(2**31),
            "0" * 30 + "5": 5,
            **dict.fromkeys(["2147483648", "1.0", "1\n", "-", "٣"]),
        },
    ),
    "date": (
        parse_date,
        {
            "1/3/2024": date(2024, 1, 3),
            "02/29/2024": date(2024, 2, 29),
            "10/10/1582": date(1582, 10, 10),
            "1/1/0024": date(24, 1, 1),
            **dict.fromkeys(
                ["2/29/2023", "13/1/2024", "1/3/24", "001/3/2024", "1/1/0000", "1/1"]
            ),
        },
    ),
    "trimmed": (
        trimmed,
        {" a b ": "a b", "\ta\u00a0": "\ta\u00a0", "  ": None, None: None},
    ),
    "cut": (
        lambda text: truncate_text(text, 2),
        {"🎨é工": "🎨é", "🎨": "🎨", "a b": "a ", None: None},
    ),
    "match_key": (match_key, {" AnN ": "ann", "ÉD": "Éd", " ": None}),
    "phone_key": (phone_key, {"(010) 2-2": "01022", "000-000": None, "n/a": None}),
    "folded": (
        folded,
        {"Ré-né\t": "rene", "Re\u0301ne\u0301": "rene", "工房 7": "工房7", "?": ""},
    ),
    "words": (words, {'Größe, 12" Pad': ["größe", "12", "pad"], "": []}),
}


@pytest.mark.parametrize("name", CASES)
def test_text_function(spark, name):
    function, expected = CASES[name]
    texts_df = make_df(spark, "text string", [(text,) for text in expected])
    assert dict(texts_df.select("text", function(col("text"))).collect()) == expected


def test_calendar_attributes_use_iso_week_and_calendar_year(spark):
    dates_df = make_df(spark, "day date", [(date(2024, 12, 30),), (date(2021, 1, 3),)])
    result_df = dates_df.select(
        *calendar_attributes("day").values(), iso_year("day"), week_start("day")
    )
    assert result_df.collect() == [
        (30, 12, 2024, 4, 1, 2025, date(2024, 12, 30)),
        (3, 1, 2021, 1, 53, 2020, date(2020, 12, 28)),
    ]


def test_ceil_to_epoch_day_uses_utc_in_any_time_zone(at_scale):
    timestamps = [utc(1970, 1, 2), utc(1970, 1, 2, 0, 0, 0, 1), utc(1969, 12, 30, 12)]
    timestamps_df = make_df(at_scale, "moment timestamp", zip(timestamps))
    assert timestamps_df.select(ceil_to_epoch_day("moment")).collect() == [
        (1,),
        (2,),
        (-1,),
    ]


def test_parsers_match_python_reference_on_random_text(spark):
    def py_parse_money(text):
        if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
            rounded = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
            return rounded if abs(rounded) < 10**8 else None

    def py_parse_int(text):
        if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31:
            return int(text)

    def py_parse_date(text):
        if re.fullmatch(r"[0-9/]+", text):
            with suppress(ValueError):
                return datetime.strptime(text, "%m/%d/%Y").date()

    rng = Random(11)
    fragments = [
        "0",
        "1",
        "5",
        "9",
        "99999",
        "2/",
        "02/",
        "29/",
        "31/",
        "1900",
        "2000",
        *".-+e \n",
    ]
    texts = {
        "".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(60_000)
    }
    parsed_columns = [
        parse(col("text")) for parse in (parse_money, parse_int, parse_date)
    ]
    result_df = (
        make_df(spark, "text string", zip(texts))
        .repartition(2)
        .select("text", *parsed_columns)
    )
    assert set(result_df.collect()) == {
        (text, py_parse_money(text), py_parse_int(text), py_parse_date(text))
        for text in texts
    }
