"""The HTML tree, selectors and record profiles on malformed and edge-case markup."""

from shelfspark.functions import html
from shelfspark.functions.records import Field, HtmlProfile, embedded_first_text, is_strict_json, \
    json_array_records, profile_records
from shelfspark.plans import profiles as P


def test_unclosed_tags_and_script_with_end_tag():
    doc = html.parse('<html><head><script>if(a</p>b){}</script></head><body><p>one<b>two'
                     '<div class="x y">in</div><!-- hidden --></body></html>')
    div = html.find(doc, "div.x")
    assert div is not None and html.text(div) == "in"
    assert html.find(doc, 'div[class="x y"]') is div
    assert html.find(doc, 'div[class="x"]') is None
    assert html.text(html.find(doc, "script")) == "if(a</p>b){}"
    assert "hidden" not in html.text(doc)


def test_end_tag_closes_nearest_open_and_ignores_strays():
    doc = html.parse("<div id=a><span>1</p>2</span><i>3</div><b>4</b>")
    outer = html.find(doc, "div#a")
    assert html.text(outer) == "123"
    assert html.find(outer, "b") is None


def test_entities_are_decoded_and_text_is_untrimmed():
    doc = html.parse('<h5> Tea &amp; Milk&#x21; </h5><a data-name="A &quot;B&quot;">x</a>')
    assert html.text(html.find(doc, "h5")) == " Tea & Milk! "
    assert html.find(doc, "a").get("data-name") == 'A "B"'


def test_void_elements_take_no_children():
    doc = html.parse('<div class="t"><img alt="Brand"><span>s</span></div>')
    tile = html.find(doc, "div.t")
    assert [c.tag for c in tile.children] == ["img", "span"]


def test_direct_children_only():
    doc = html.parse('<div class="g"><div class="t a"><img alt="A"></div><p><div class="t b"></div></p></div>')
    grid = html.find(doc, "div.g")
    assert [c.get("class") for c in html.child_elements(grid, "div")] == ["t a"]


def test_link_records_token_semantics():
    # Made-up page for the test: nested, unclosed and commented links.
    markup = ('<a href="/1">one<a href="/2">two</a> tail <A HREF="/3">three<!-- c --> '
              '<script>x</a></script><a name="n">no href</a><a href="/4">')
    assert html.link_records(markup) == [
        (1, "/1", "onetwo"), (2, "/2", "two"), (3, "/3", "three x</a>no href"), (4, "/4", ""),
    ]


def test_profile_round_trip():
    rows = [("Milk 1L", "120", "Acme", "1L"), ("Tea & Co", "99", None, "6入"), ("", "0", "", "")]
    cards = []
    for name, price, brand, variant in rows:
        attrs = f'data-name="{html_escape(name)}" data-price="{price}" data-variant="{variant}"'
        if brand is not None:
            attrs += f' data-brand="{brand}"'
        cards.append(f'<div class="prod-tile row"><a class="tile-link" {attrs}><img src="x">{name}</a></div>')
    body = '<html><body><div id="productgrid">' + "".join(cards) + '<div class="prod-tile row"></div></div></body></html>'
    got = profile_records(P.ATTRIBUTE_CARDS, body)
    assert got == [(i + 1, *r) for i, r in enumerate(rows)] + [(4, None, None, None, None)]


def html_escape(text):
    return text.replace("&", "&amp;").replace('"', "&quot;")


def test_second_match_field_and_missing_default():
    profile = HtmlProfile(
        name="t", container=("div.c",), records="div.r",
        fields=(Field("second", ("p",), nth=2), Field("opt", ("i",), missing="")),
    )
    body = '<div class="c"><div class="r"><p>a</p><p>b</p></div><div class="r"><p>a</p><i>x</i></div></div>'
    assert profile_records(profile, body) == [(1, "b", ""), (2, None, "x")]


def test_missing_container_gives_no_records():
    assert profile_records(P.ATTRIBUTE_CARDS, "<html><body>nothing</body></html>") == []
    assert profile_records(P.ATTRIBUTE_CARDS, None) == []


def test_strict_json():
    assert is_strict_json('{"a": 1}')
    assert is_strict_json('\ufeff[1, 2]')
    assert not is_strict_json('{"a": 1} x')
    assert not is_strict_json('{"a": NaN}')
    assert not is_strict_json("{'a': 1}")
    assert not is_strict_json('{"a": 1')
    assert not is_strict_json('{"a": "x\ty"}')


def test_json_array_records_keeps_number_text_and_positions():
    body = '\ufeff{"data": [{"name_zh": "A", "capacity": 1.50}, 5, null, {"name_zh": null}, {"x": 1}]}'
    assert json_array_records(body, "data", ("name_zh", "capacity")) == [
        (1, "A", "1.50"), (4, None, None), (5, None, None),
    ]
    assert json_array_records('{"data": 5}', "data", ("a",)) == []
    assert json_array_records("not json", "data", ("a",)) == []


def test_embedded_first_text():
    assert embedded_first_text('{"html": "<div><span>10顆</span><span>x</span></div>"}', "html", "span") == [(1, "10顆")]
    assert embedded_first_text('{"html": 5}', "html", "span") == [(1, None)]
    assert embedded_first_text('{"other": "<span>a</span>"}', "html", "span") == [(1, None)]
    assert embedded_first_text('{"html": "<b>no span</b>"}', "html", "span") == [(1, None)]


def test_plain_pages_take_the_short_way_to_the_same_tree():
    def tree(element):
        return [element.tag, element.attrs, html.text(element), [tree(x) for x in element.children if isinstance(x, html.Element)]]

    def by_tokenizer(page):
        builder = html._TreeBuilder()
        builder.feed(page)
        builder.close()
        return builder.root

    plain = ('<!DOCTYPE html>\n<html><title>A &amp; B</title><script>if (a</p>b) {}</script><div class="x" class="y">'
             '<p>one<br>two</div></i><!-- three -->&lt;4</html>')
    assert tree(html._parse_plain(plain)) == tree(by_tokenizer(plain))
    for other in ("<a href=x>1</a>", "<p", "<title><b>1</b></title>", "<script>1", "<script>'<!--'</script>", '<a b="&amp;">', "<A>", "a<b", "<![x]>"):
        assert html._parse_plain(other) is None
        assert tree(html.parse(other)) == tree(by_tokenizer(other))
