"""Rules and equivalent addresses; articles of pages from several made-up templates."""

from __future__ import annotations

import random

from reviewlens.llm.urlfilter import ALLOW, BLOCK, Rule, judge
from reviewlens.llm.wrappers import extract, infer

RULES = [Rule(ALLOW, "org", "/"), Rule(BLOCK, "bad.org", "/x/"), Rule(BLOCK, "net", "/no/")]
PAGES = "page_id long, url string, html string"


def _verdicts(spark, rows, redirects=None, **options):
    found = judge(spark.createDataFrame(rows, PAGES), RULES, redirects and spark.createDataFrame(redirects, "source string, target string"), **options)
    return {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found.collect()}


def test_rules_and_equivalents(spark):
    link = '<head><link href="{}" rel="canonical"></head>'
    rows = [(1, "http://A.Bad.org/x/1?q#f", ""), (2, "http://bad.org/y", None), (3, "http://notbad.org/x/", ""), (4, "https://s.net/no/1", ""),
            (5, "http://copy.com/1", link.format("https://s.net/no/1")), (6, "http://copy.com/2", '<meta http-equiv="refresh" content="0; url=/1">'),
            (7, "http://copy.com/3", link.format("http://bad.org/y")), (8, "http://copy.com/4", link.format("//copy.com/3")), (9, None, None),
            (10, "no scheme", ""), (11, "http://hop.com", ""), (12, "http://clean.com/a", ""), (13, "http://www.copy.com/1/#top", "")]
    got = _verdicts(spark, rows, [("http://hop.com", "http://mid.com/"), ("http://mid.com/", "http://copy.com/1")], variants=True)
    assert got == {
        1: ("a.bad.org", "/x/1", "bad.org/x/", BLOCK), 2: ("bad.org", "/y", "org/", ALLOW), 3: ("notbad.org", "/x/", "org/", ALLOW), 4: ("s.net", "/no/1", "net/no/", BLOCK),
        5: ("copy.com", "/1", None, BLOCK), 6: ("copy.com", "/2", None, BLOCK), 7: ("copy.com", "/3", None, ALLOW), 8: ("copy.com", "/4", None, ALLOW),
        9: ("", "", None, ALLOW), 10: ("", "", None, ALLOW), 11: ("hop.com", "", None, BLOCK), 12: ("clean.com", "/a", None, ALLOW), 13: ("www.copy.com", "/1/", None, BLOCK)}
    assert _verdicts(spark, []) == {}


def test_only_declared_links_count_and_all_of_them(spark):
    blocked = "https://s.net/no/1"
    both = f'<link rel="canonical" href="http://copy.com/own"><meta content="0;url={blocked}"\n http-equiv=refresh>'
    rows = [(1, blocked, ""), (2, "https://www.copy.com/a", both), (3, "http://copy.com/own", ""), (4, "http://copy.com/a", ""),
            (5, "http://far.com/", f'<link data-x="{"y" * 5000}" rel=canonical href={blocked}>'), (5, "http://far.com/", None), (6, "http://long.com/" + "z" * 100_000, "<link " * 20_000)]
    assert {k: v[3] for k, v in _verdicts(spark, rows).items()} == {1: BLOCK, 2: BLOCK, 3: BLOCK, 4: ALLOW, 5: BLOCK, 6: ALLOW}


def test_articles_of_several_templates(spark):
    draw = random.Random(8)
    say = lambda n: " ".join(draw.choice(["tea", "rain", "lamp", "salt", "wood"]) + str(draw.randrange(99)) for _ in range(n))
    templates = [
        lambda h, p: f'<nav><a href="/">{say(2)}</a></nav><article><h1>{h}</h1><p>{p[0]}<br>{p[1]}<aside>{say(3)}</aside><p>{p[2]}<div class="comments"><p>{say(9)}</div></article><footer>{say(5)}</footer>',
        lambda h, p: f'<div id="menu"><ul><li><a href=x>{say(1)}</a></li></ul></div><div class="cookie-notice">{say(4)}</div><div class="story"><h2>{h}</h2><p>{p[0]}</p><p>{p[1]}</p><p>{p[2]}</p></div><form>{say(3)}</form><p>Made by hand</p>',
        lambda h, p: f'<main><h1>{h}</h1>{"".join(f"<p>{x}</p>" for x in p)}</main><!-- <p>no</p> --><script>"<p>no</p>"</script>']
    rows, expected = [], {}
    for k in range(24):
        head, body = say(3), [say(20), say(15), say(30)]
        rows.append((k, f"http://h{k % 3}.example.com/{k}", f"<html><title>T</title><body>{templates[k % 3](head, [f'{x} &amp;  <b>x</b>y' for x in body])}</body></html>"))
        expected[k] = " ".join([head, *(f"{x} & xy" for x in body)])
    rows += [(100, None, "<p>a&nbsp;b</p>"), (101, "http://h0.example.com", None), (102, "http://h0.example.com", ""), (103, "http://h0.example.com", "plain < text")]
    expected |= {100: "a b", 101: "", 102: "", 103: "plain < text"}
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in extract(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {k: (t, len(t)) for k, t in expected.items()}
    assert extract(spark.createDataFrame([], PAGES)).count() == 0


def test_wrapper_has_optional_and_repeated_groups():
    wrapper = infer(["<div id=a><p>x<p>y</div><div id=b>z</div>", "<div id=a><p>x</div>"])
    assert [(path[-1], optional, repeated) for path, _, optional, repeated in wrapper] == [("div a", False, True), ("div b", True, False)]


def test_names_around_the_article_and_template_text(spark):
    """Pages made up for this test: an opaque notice on every page of a host, and telling names that tell nothing."""
    page = lambda k, body: (k, f"http://host{body[0]}.org/{k}", body[1])
    story = lambda k: f"<p>Story {k} begins here with words of its own.</p><ul><li>point {k}</li></ul><blockquote>quote {k}</blockquote>"
    told = lambda k: f"Story {k} begins here with words of its own. point {k} quote {k}"
    rows = [page(k, ("a", f"<div class='site has-sidebar'><article>{story(k)}<div class='side-effects'>dizzy {k}</div></article></div>")) for k in range(5)]
    rows += [page(k, ("b", f"<main>{story(k)}<div class='x7'><p>Subscribe now</p></div></main>")) for k in range(10, 18)]
    rows += [page(k, ("c", f"<div class='q1'><p>Copied story, the same on all pages.</p><p>{k}</p></div>")) for k in range(20, 28)]
    rows += [page(k, ("d", f"<div class='top'><a href='/'>Home</a></div><div class='q2'>{story(k)}</div>")) for k in range(30, 38)]
    got = {r["page_id"]: r["text"] for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    expected = {k: f"{told(k)} dizzy {k}" for k in range(5)} | {k: told(k) for k in [*range(10, 18), *range(30, 38)]}
    assert got == expected | {k: f"Copied story, the same on all pages. {k}" for k in range(20, 28)}


def test_rare_groups_inside_the_article_stay(spark):
    """Pages made up for this test: one of many has a table and a short remark that no other page has."""
    long = lambda k: " ".join(f"word{k * j % 97}" for j in range(1, 60))
    page = lambda k, more="": (k, f"http://e.org/{k}", f"<div class='bar'>Since 1990</div><div class='q3'><div class='t'><p>{long(k)}</p></div>{more}</div>")
    rows = [page(k) for k in range(1, 40)] + [page(k, "<div class='t'><p>and more</p></div><table><tr><td>7<td>8</table>") for k in (40, 41)]
    got = {r["page_id"]: r["text"] for r in extract(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {k: long(k) + (" and more 7 8" if k >= 40 else "") for k in range(1, 42)}


def test_every_page_of_a_host_counts(spark):
    """Pages made up for this test: a slot with the same text on most pages of a host, but not on nearly all, is no template."""
    story = lambda k: " ".join(f"word{k}x{j}" for j in range(20))
    tip = lambda k: "Serve it warm" if k % 40 < 34 else f"Serve it in {k} cups"
    rows = [(k, f"http://h{k // 40}.org/{k}", f"<main><p>{story(k)}</p><div class='x7'>{tip(k)}</div></main>") for k in range(480)]
    got = {r["page_id"]: r["text"] for r in extract(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {k: f"{story(k)} {tip(k)}" for k in range(480)}
