"""JSON of any depth and length, and markup that is not well formed."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfspark.functions import html, records

VALUES = st.recursive(st.none() | st.booleans() | st.text() | st.integers().map(lambda x: records._Number(x)),
                      lambda inner: st.lists(inner) | st.dictionaries(st.text(), inner), max_leaves=20)


def test_long_numbers_and_deep_nesting_are_json():
    assert records.is_strict_json("1" * 5000) and records.is_strict_json("[" * 20_000 + "]" * 20_000)
    assert records.is_strict_json('{"a":' * 20_000 + "1" + "}" * 20_000)
    for body in ("[" * 20_000 + "]" * 19_999, "[" * 20_000 + "1,]" + "]" * 19_999, "[" * 20_000 + "NaN" + "]" * 20_000):
        assert not records.is_strict_json(body)
    deep = "[" * 20_000 + "1" * 5000 + "]" * 20_000
    assert records.json_array_records(f'{{"data":[{{"a":{deep}}}]}}', "data", ("a",)) == [(1, deep.replace("1" * 5000, '"' + "1" * 5000 + '"'))]


@settings(max_examples=300, deadline=None)
@given(VALUES, st.integers(0, 40), st.text(alphabet='{}[],:" 1e', max_size=2))
def test_deep_parser_agrees_with_the_library(value, place, noise):
    text = json.dumps(value, indent=1)
    text = text[:place] + noise + text[place:]
    try:
        want = json.loads(text, parse_int=records._Number, parse_float=records._Number, parse_constant=records._reject_constant)
    except ValueError:
        want = ValueError
    try:
        got = records._parse_deep_json(text)
    except ValueError:
        got = ValueError
    assert got == want


def test_malformed_markup_keeps_its_links():
    assert html.link_records('<a href="1">a</a><![foo[ bar ]]><a href="2">b</a>') == [(1, "1", "a"), (2, "2", "b")]
    assert html.link_records('<a href="x"/>text</a>') == [(1, "x", "text")]
    assert html.link_records("<a href>t</a>") == [(1, "", "t")]
    card = html.find(html.parse('<div class="promo-card"/><h5>x</h5></div>'), "div.promo-card")
    assert html.text(card) == "x"


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(["<", ">", "!", "[", "]", "--", "a", " href=", '"', "/", "?", "&", "#", ";", "script", "CDATA[", "doctype", "x", " ", "\n"]), max_size=25))
def test_no_markup_is_refused(parts):
    html.parse("".join(parts))
    html.link_records("".join(parts))
