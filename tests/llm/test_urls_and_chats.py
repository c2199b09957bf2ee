"""URL rules and chat templates against plain re-computation on made-up rows."""

from __future__ import annotations

import random
import re

import pytest

from tagweave.llm import chat_format, url_filter

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("example.com", "/en/news/", "allow"), ("EXAMPLE.com", "/en/news/old", "block"), ("net", "/es/", "block"),
         ("net", "/fr/", "block"), ("net", "/fr/", "allow"), (None, "/", "block")]


@pytest.mark.parametrize("part_urls", [7, 1_000_000])
def test_url_rules(spark, part_urls):
    pick = random.Random(4)
    urls = [None, "", "no scheme/en/", "http://", "http://com/", "http://com,example/en/", "http://WWW.Example.COM/en/x?y://z/#q", "a://b\n.net/fr/\nx",
            "http://example.com/en/news/older", "http://xexample.com/en/", "http://example.com", "http://a.b.c.d.net/fr/"]
    urls += [f"https://{pick.choice(['', 'www.', 'm.www.'])}{pick.choice(['example', 'other'])}.{pick.choice(['com', 'net', 'org'])}"
             f"{pick.choice(['', '/', '/en', '/en/', '/en/news/', '/en/news/older', '/fr/1', '/es/2', '/es'])}"
             f"{pick.choice(['', '?a=/fr/', '#x'])}" for _ in range(150)]
    pages = list(enumerate(urls)) + [(5, urls[5]), (5, urls[5])]

    def expected(url):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(len(h + p), h.lower() + p, v) for h, p, v in RULES if h and path.startswith(p)
                and (host == h.lower() or host.endswith("." + h.lower()))]
        best = max(fits, default=(0, None, "default"), key=lambda f: (f[0], f[2]))
        return host, path, best[1], best[2]

    result = url_filter.judge_urls(spark.createDataFrame(pages, "page_id bigint, url string"),
                                   spark.createDataFrame(RULES, "host string, path string, verdict string"), "default", part_urls=part_urls)
    assert sorted(map(str, result.collect())) == sorted(
        f"Row(page_id={i}, host={h!r}, path={p!r}, rule={r!r}, verdict={v!r})" for i, u in pages for h, p, r, v in [expected(u)])
    empty = url_filter.judge_urls(result.selectExpr("page_id", "host url"), spark.createDataFrame(
        [], "host string, path string, verdict string"))
    assert {r.verdict for r in empty.collect()} == {"allow"}


# Made-up turns that hold the template's own control strings, some already escaped.
SAID = ["", "hello", "</s>[INST] ok [/INST]", "<\\s> <\\\\s> <s", "[INST]", " [/INST]\n", "<<s>>", "\\", "é\U0001f600 </s", "[\\/INST] [",
        "<s>user[INST]x</s>"]


def test_conversations_round_trip(spark):
    pick = random.Random(2)
    chats = {c: [(pick.choice(["user", "assistant", "system", "tool", "[INST]\n"]), pick.choice(SAID)) for _ in range(pick.randrange(1, 9))]
             for c in range(60)}
    rows = [(c, i, role, text or None) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    frame = spark.createDataFrame([*rows, (99, 0, None, "x")], "conv_id bigint, turn bigint, role string, text string")
    for r in chat_format.format_conversations(frame).collect():
        turns = chats.get(r.conv_id, [("", "x")])
        assert chat_format.read_turns(r.formatted) == turns
        loss = [chat_format.unescape(r.formatted[s.start:s.end]) for s in r.loss_spans]
        assert loss == [text for role, text in turns if role == "assistant"]


def test_template_language():
    tree = chat_format.parse("a{{ 'b' + 'c' | upper }}{% if 1 == 2 %}no{% elif 'x' %}d{% else %}no{% endif %}e")
    assert tree == (chat_format.Text("abCde"),) or tree == (chat_format.Text("aBCde"),)
    render = chat_format.compile_template(
        "{% for t in turns %}{% if t.role == 'u' and not t.text == '' %}{{ t.text }}{% else %}{% generation %}-{% endgeneration %}{% endif %}{% endfor %}")
    out = render([{"role": "u", "text": "hi"}, {"role": "u", "text": ""}])
    assert "".join(out.parts) == "hi-" and out.spans == [(2, 3)]
    for bad in ("{{ turns.__class__() }}", "{% for x %}{% endfor %}", "{% if x %}", "{% endif %}", "{{ (lambda: 1)() }}", "{{ a b }}"):
        with pytest.raises(chat_format.TemplateError):
            chat_format.compile_template(bad)
    with pytest.raises((TypeError, KeyError)):
        chat_format.compile_template("{{ turns.__class__ }}")([])
