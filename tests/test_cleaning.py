"""Test text and number parsing. All malformed values are synthetic."""

import itertools
import math
import re
import sys
import unicodedata

from peerlens.functions.expressions import literal
from peerlens.functions.parsing import (
    SPACE_SEPARATORS,
    infinity_to_null,
    to_count,
    to_number,
    trim_spaces,
)
from peerlens.marts.lines import service_lines
from tests.builders import make_df, make_raw_df, make_raw_line


def evaluate_sql_expr(spark, sql, texts):
    return dict(
        make_df(spark, [[text] for text in texts], "text string")
        .selectExpr("text", sql)
        .collect()
    )


def test_space_separators_match_unicode_zs_category():
    assert set(SPACE_SEPARATORS) == {
        chr(c) for c in range(sys.maxunicode) if unicodedata.category(chr(c)) == "Zs"
    }


def test_trim_spaces_matches_python_strip_of_separators(spark):
    texts = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product(" \u00a0\u3000\taà😀", repeat=n)
    ]
    assert evaluate_sql_expr(spark, trim_spaces("text"), texts) == {
        text: text.strip(SPACE_SEPARATORS) for text in texts
    }


def test_parses_only_finite_decimal_numbers(spark):
    texts = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product("10.e-+ \tdF", repeat=n)
    ]
    texts += [
        "NaN",
        "Infinity",
        "-inf",
        "0x1p3",
        "1e999",
        "1,200",
        "$5",
        "1_000",
        "７",
        "7\n",
        "\u00a07",
        "2.5E+2",
    ]
    decimal_pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)
    expected = {
        t: (
            float(t)
            if decimal_pattern.fullmatch(t) and math.isfinite(float(t))
            else None
        )
        for t in texts
    }
    assert (
        evaluate_sql_expr(spark, infinity_to_null(to_number("text")), texts) == expected
    )


def test_counts_round_half_away_from_zero_within_int_range(spark):
    expected = {
        "12.5": 13,
        "12.4": 12,
        "-12.5": -13,
        "0.5": 1,
        "0.49999999999999994": 0,
        "1.4999999999999998": 1,
        "2147483647.4": 2147483647,
        "2147483647.5": None,
        "-2147483648.4": -2147483648,
        "-2147483648.5": None,
        None: None,
    }
    assert evaluate_sql_expr(spark, to_count("double(text)"), expected) == expected


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "",
        "é😀",
        -3,
        2**40,
        1e-7,
        True,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_service_lines_renames_decodes_and_casts_columns(spark):
    line = make_raw_line(
        " 17\u2003",
        payment=2,
        tot_srvcs="10.5",
        rndrng_prvdr_first_name="  ",
        rndrng_prvdr_city=" ",
        rndrng_prvdr_state_abrvtn=" ca",
        rndrng_prvdr_ent_cd="O",
        place_of_srvc="F ",
        hcpcs_drug_ind="y",
    )
    row = service_lines(make_raw_df(spark, [line])).first()
    assert (
        row.rendering_npi,
        row.provider_state,
        row.provider_first_name,
        row.provider_city,
    ) == ("17", "CA", None, "")
    assert (row.provider_entity_type, row.place_of_service, row.is_drug_code) == (
        "Organization",
        "F ",
        False,
    )
    assert (row.total_services, row.est_total_payment) == (11, 21.0)


def test_suppression_flag_is_set_only_below_threshold(spark):
    lines = service_lines(
        make_raw_df(
            spark, [make_raw_line(tot_benes=count) for count in ("10", "10.5", "*")]
        )
    )
    assert dict(
        lines.select("total_beneficiaries", "is_near_suppression_threshold").collect()
    ) == {
        10: True,
        11: False,
        None: None,
    }
