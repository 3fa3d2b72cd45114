"""Strict parsing of attribute values and JSON that Spark's built-in parsers accept. Malformed inputs are synthetic."""

from datetime import date

from clientela.functions.parsing import parse_json_field


def test_parse_json_field_returns_null_for_malformed_json(frame):
    malformed = [
        "{'k': 5}",
        '{"k": 5} junk',
        '{"k": 5}, {"k": 6}',
        '{"k": 5}]',
        '[{"k": 5}]',
        '{"k": 5',
        '{"k": NaN}',
        "",
    ]
    expected = dict.fromkeys(
        [*malformed, None, "null", "5", '{"k": null}', '{"other": {"k": 1}}']
    )
    expected |= {
        ' {"k": 5} ': "5",
        '{"a": [1], "k": "x\\"y"}': 'x"y',
        '{"k": true}': "true",
    }
    json_df = frame([(text,) for text in expected], "text string")
    assert (
        dict(json_df.select("text", parse_json_field("text", "k")).collect())
        == expected
    )
