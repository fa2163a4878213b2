import random
import re
import time
from html import unescape

import numpy as np
from pyspark.sql import functions as F

from ridelake.llm import main_text, url_filter
from ridelake.llm.labelled_pages import labelled_pages


def plain_rule(url):
    """Host, path and site rule in plain Python."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest)[0]
    path = re.split(r"[?#]", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r, _ in url_filter.SITE_RULES
            if ("." + host).endswith("." + r.split("/")[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_site_rules_match_plain_python(spark, odd):
    urls = [None, "", "no scheme.net/", "http://a.NET/x?y#z", "http://net", "http://net/", "http://xnet/", "a://b://c.net/d",
            "https://www.example.net/en/1", "https://example.net/EN/1", "http://x.example.com/de/?q", "http://a.org/fr/#t",
            "http://a.org?/fr/", "http://\u00c4.Org/fr/x\ny"]
    urls += [r.url for r in spark.read.parquet(f"{odd}/pages.parquet").collect()]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    labelled = pages.select("url", F.lit(None).cast("boolean").alias("bad"))
    verdicts = dict(url_filter.SITE_RULES)
    found = url_filter.judge_urls(pages, labelled).collect()
    assert len(found) == len(urls)
    for r in found:
        assert (r.host, r.path, r.rule) == plain_rule(r.url)
        assert r.verdict == verdicts.get(r.rule, "allow")


def test_mined_rules_block_bad_token_pairs(spark):
    # Made-up sites: only "win" together with "casino" is bad.
    rng = random.Random(1)
    rows = []
    for i in range(600):
        words = rng.sample(["casino", "win", "news", "sport", "blog"], 2)
        rows.append((f"http://{words[0]}.site.example/{words[1]}/{i}", {"casino", "win"} == set(words)))
    labelled = spark.createDataFrame(rows + [(None, True), ("http://casino.site.example/news", None)], "url string, bad boolean")
    pages = labelled.withColumn("page_id", F.monotonically_increasing_id())
    found = url_filter.judge_urls(pages, labelled, ()).collect()
    assert len(found) == 602
    assert all((r.verdict == "block") == r.bad for r in found if r.url and r.bad is not None)
    assert url_filter.judge_urls(pages, labelled.limit(0), ()).filter("verdict = 'block'").count() == 0


def test_marginals_match_enumeration():
    model = main_text.TreeModel()
    rng = np.random.RandomState(0)
    model.node, model.pair = rng.normal(0, 1, main_text.N_FEATURES), rng.normal(0, 1, (2, 2, 2))
    tree = main_text.PageTree("<nav><ul><li>a</li></ul></nav><div class=x><p>b c.</p><p>d</p></div><footer>e</footer>")
    x = tree.features()
    size = len(tree.tag)
    kinds = x[:, main_text.SETS_APART].any(axis=1).astype(int)
    weights = np.zeros(size)
    total = 0.0
    for code in range(2 ** size):
        state = [(code >> k) & 1 for k in range(size)]
        score = sum((x[k] @ model.node) * state[k] for k in range(size))
        score += sum(model.pair[kinds[k]][state[tree.parent[k]]][state[k]] for k in range(1, size))
        total += np.exp(score)
        weights += np.exp(score) * np.array(state)
    belief, pairs = model.marginals(tree, x)
    assert np.allclose(belief, weights / total)
    assert np.isclose(pairs.sum(), size - 1)


def test_main_text_of_unseen_pages(spark, odd):
    model = main_text.TreeModel().fit(labelled_pages())
    rows = [(r.page_id, r.url, r.html) for r in spark.read.parquet(f"{odd}/pages.parquet").collect()]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), model,
                                        ["page_id", "url", "text"][:2]).collect()
    html = {r[0]: r[2] for r in rows}
    assert len(found) == len(rows)
    for r in found:
        source = html[r.page_id] or ""
        article = source[source.find("<article>") + 9:source.find("</article>")] if source else ""
        blocks = (" ".join(unescape(b).split()) for b in re.split(r"(?:<[^>]*>)+", article))
        assert r.text == "\n".join(b for b in blocks if b)


def test_labelled_content_is_found():
    model = main_text.TreeModel().fit(labelled_pages())
    wrong = words = 0
    for page in labelled_pages(copies=3, seed=77):
        tree = main_text.PageTree(page)
        belief, _ = model.marginals(tree, tree.features())
        wrong += sum(w for w, s, b in zip(tree.words, tree.main, belief) if s != (b >= 0.5))
        words += sum(tree.words)
    assert wrong < 0.02 * words


def test_broken_markup():
    model = main_text.TreeModel().fit(labelled_pages(), rounds=60)
    # A made-up page with unclosed, crossed and stray tags.
    text = "One long sentence, with words that matter to the reader, and then another one. " * 3
    page = (f"<article><p>{text}&amp; more<p>b&nbsp;c<br>d <b>e<i>f</b>g</i><script>if (a<b) '</p>'</script><!-- x --></article>"
            "<footer>&copy; site</footer></div></p>")
    assert model.extract(page) == f"{text}& more\nb c d efg"
    for empty in (None, "", "   ", "<html></html>", "<script>x</script>"):
        assert model.extract(empty) == ""
    assert model.extract("<div>" * 3000 + "x") in ("", "x")


def test_stray_tags_take_time_in_proportion():
    def seconds(tags):
        start = time.perf_counter()
        main_text.PageTree("<p>" + "<b>" * tags + "x" + "</i>" * tags)
        return time.perf_counter() - start
    assert seconds(20_000) < 10 * seconds(4_000) + 0.1


def test_a_long_shared_path_is_one_rule(spark):
    # Made-up site: thirty bad pages lie below one path of thirty words.
    deep = "/".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(30))
    rows = [(f"http://deep.example/{deep}/{i}", True) for i in range(30)] + [(f"http://deep.example/{i}/x", False) for i in range(70)]
    labelled = spark.createDataFrame(rows, "url string, bad boolean")
    rules = url_filter.mine_rules(labelled)
    assert rules.count() <= 3
    found = url_filter.judge_urls(labelled, labelled, ()).collect()
    assert all((r.verdict == "block") == r.bad for r in found)
