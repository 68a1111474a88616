import random

import pytest
from pyspark.sql import functions as F

from grantline.functions.csv import first_line, split_cells, split_lines
from grantline.functions.dates import parse_iso_date
from grantline.functions.identity import fingerprint
from grantline.functions.numbers import parse_double, parse_int, restore_code
from grantline.functions.text import normalise
from grantline.operators.messages import decode_leniently, decode_strictly
from grantline.schema import MESSAGES_SCHEMA, STRING, make_schema
from grantline.sources.tables import create_small_df
from tests.support import by_hand, made_up
from tests.support.tables import assert_same_rows, select_columns


@pytest.fixture
def check(spark):
    """Return a helper that compares a column expression on ``text`` with a Python reference function."""

    def assert_matches_reference(texts, expression, reference_fn):
        df = create_small_df(
            spark, [{"text": text} for text in texts], make_schema(text=STRING)
        )
        assert dict(df.select("text", expression).collect()) == {
            text: reference_fn(text) for text in texts
        }

    return assert_matches_reference


def generate_random_strings(tokens, longest=8, n=3_000):
    """Return up to ``n`` distinct random strings, each made of at most ``longest`` tokens."""
    rng = random.Random(0)
    return {"".join(rng.choices(tokens, k=rng.randint(0, longest))) for _ in range(n)}


def test_normalise_uses_unicode_decomposition_for_all_bmp_characters(check):
    characters = "".join(
        chr(code) for code in range(0x10000) if not 0xD800 <= code <= 0xDFFF
    )
    texts = [characters[start : start + 16] for start in range(0, len(characters), 16)]
    check(
        [*texts, *generate_random_strings("aÉœ _\t\xa0'(")],
        normalise(F.col("text")),
        by_hand.normalised,
    )


def test_split_cells_handles_mixed_quotes_and_delimiters(check):
    check(
        generate_random_strings(['"', '"', ",", "a", "\n", "\\", "é"]),
        split_cells(F.col("text"), ","),
        by_hand.line_cells,
    )


def test_split_lines_handles_mixed_quotes_and_line_endings(check):
    texts = generate_random_strings(['"', '"', ";", "a", "\n", "\r", " "], longest=10)
    check(
        texts,
        F.transform(
            split_lines(F.col("text"), ";"), lambda line: split_cells(line, ";")
        ),
        by_hand.file_lines,
    )
    texts_with_header = list(filter(by_hand.file_lines, texts))
    check(
        texts_with_header,
        split_cells(first_line(F.col("text"), ";"), ";"),
        lambda text: by_hand.file_lines(text)[0],
    )


def test_numeric_parsers_handle_arbitrary_formats(check):
    texts = generate_random_strings("0099184.eE+- d", longest=6) | {
        "1e309",
        "-1e309",
        "1.7e308",
        "2147483647",
        "2147483648",
        "NaN",
    }
    check(texts, parse_double(F.col("text")), by_hand.number)
    check(
        texts,
        parse_int(F.col("text")),
        lambda text: by_hand.cast_field("code_region", text),
    )
    check(texts, restore_code(F.col("text"), 5), lambda text: by_hand.restored(text, 5))


def test_parse_iso_date_accepts_only_valid_iso_dates(check):
    check(made_up.SAMPLE_DATES, parse_iso_date("text"), by_hand.valid_day)


def test_fingerprint_distinguishes_null_positions_and_ignores_column_order(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
        ('a","b', None),
        ("a", "b"),
        ("ab", ""),
    ]
    df = spark.createDataFrame(pairs, "x string, y string")
    fingerprints = df.select(fingerprint(("x", "y")), fingerprint(("y", "x"))).collect()
    assert len(set(fingerprints)) == len(pairs) and all(
        xy == yx for xy, yx in fingerprints
    )


@pytest.mark.parametrize("strict", [True, False])
def test_decoding_corrupted_messages_matches_reference_json_parser(spark, strict):
    # Synthetic messages, each mutated by one insertion, replacement, deletion or truncation.
    valid_json = '{"acteur":"a\\"é","code_region":-12,"skipped":[{"k":1.5e3},"x",NaN],"total_indus":20.25}'
    tokens = [
        *"\"\\{}[],:+-.0e \t\0\f/#'\xa0",
        "",
        "null",
        "NaN",
        "-Infinity",
        "INF",
        "}{",
        "//",
    ]
    texts = {
        valid_json[:pos] + token + valid_json[pos + n :]
        for pos in range(len(valid_json) + 1)
        for n in (0, 1, 3, 99)
        for token in tokens
    }
    messages = [
        made_up.make_message(offset, text.encode())
        for offset, text in enumerate(sorted(texts))
    ]
    decoded_df = (decode_strictly if strict else decode_leniently)(
        create_small_df(spark, messages, MESSAGES_SCHEMA)
    )
    columns = ("msg_value", "acteur", "code_region", "total_indus")
    expected = [
        select_columns(row, *columns) | {"readable": row["sent"] is not None}
        for row in by_hand.decoded(messages, strict)
    ]
    assert_same_rows(
        decoded_df.selectExpr(*columns, "sent IS NOT NULL AS readable"), expected
    )
