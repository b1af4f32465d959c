"""Quality rules, learned scores, benchmark leaks and page text."""

from collections import Counter

from corpus import documents, frame, sentence, words
from pyspark.sql import functions as F

from reelhouse.llm.decontamination import drop_leaked_documents, find_leaks
from reelhouse.llm.page_text import extract_page_text, main_blocks, style_tree, unimportant_branches
from reelhouse.llm.quality_classifier import quality_score, train_quality_network
from reelhouse.llm.quality_rules import judge_documents, text_measures
from reelhouse.llm.toxicity import Grammar, learn_grammar, toxicity_score


def test_measures_equal_a_plain_count(spark):
    def count(text):
        w = words(text)
        times = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        again = {j for i in range(len(w) - 7) if times[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in "".join(w)), len(lines) - len(set(lines)), len(again), len(lines)

    rows = [*documents(), (900, "a # b\na # b\n" * 9 + "<c>", None, None, None, None, None, None)]
    got = {(r.doc_id, tuple(r)[1:]) for r in text_measures(frame(spark, rows)).collect()}
    assert got == {(r[0], count(r[1])) for r in rows}


def test_limits_follow_each_source(spark):
    row = lambda i, text, source: (i, text, "en", source, 0, 0, "", 0)
    plain = [row(i, sentence(i, 50), "books") for i in range(30)]
    marked = [row(100 + i, " ".join(f"{w}#" for w in sentence(i, 50).split()), "code") for i in range(30)]
    stray = row(200, marked[0][1], "books")
    kept = {r.doc_id: r.kept for r in judge_documents(frame(spark, [*plain, *marked, stray, row(300, None, None)])).collect()}
    assert all(kept[r[0]] for r in (*plain, *marked))
    assert not kept[200] and not kept[300]
    assert judge_documents(frame(spark, [])).collect() == []


def test_quality_is_learned_and_holds_on_other_texts(spark):
    good = lambda i: sentence(i, 80)
    bad = lambda i: sentence(i, 80).replace(" ", "$$$ ")
    docs = frame(spark, [(i, (good if i % 2 else bad)(i), None, None, None, None, None, None) for i in range(120)] + [
        (500, None, None, None, None, None, None, None), (501, "", None, None, None, None, None, None)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(90, None)], "doc_id long, quality int")
    network = train_quality_network(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", quality_score(network)("text").alias("score")).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(80, 120))
    assert scores[500] == scores[501] and 0 <= scores[500] <= 1


def test_the_grammar_weighs_clauses():
    # Insults made up for the test.
    score = lambda text: Grammar().score([text.encode()])[0]
    assert score("you are an idiot") > score("idiot") > score("he wrote idiot") > score("nice day")
    assert score("you are not an idiot") < 0.5 < score("you are an idiot. not today")
    assert score("the path was long") == score("") == Grammar().score([None])[0] < 0.5


def test_insults_of_unknown_languages_are_learned(spark):
    # "zorb..." stands for an insult that no list knows; it is made up for the test.
    def text(i):
        w = sentence(i, 60).split()
        if i % 2:
            w[i % 50] = f"zorb{w[3]}"
            w[(i * 7) % 50] = f"zorb{w[4]}"
        return " ".join(w)

    docs = frame(spark, [(i, text(i), None, None, None, None, None, None) for i in range(160)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, toxic int")
    score = toxicity_score(learn_grammar(docs, labels))
    got = {r.doc_id: r.score for r in docs.select("doc_id", score("text").alias("score")).collect()}
    assert all((got[i] >= 0.5) == bool(i % 2) for i in range(120, 160))


def test_leaks_need_question_and_answer(spark):
    item = f"{sentence(70, 30)}. {sentence(71, 8)}."
    question, answer = item.split(". ")
    texts = {1: f"{sentence(72, 300)} {item} {sentence(73, 300)}", 2: f"{sentence(74, 90)} {question}. {sentence(75, 90)}",
             3: f"{sentence(76, 90)} {answer}", 4: item.upper().replace(" ", "***\n"), 5: None, 6: "", 7: sentence(77, 3000)}
    docs = frame(spark, [(i, t, None, None, None, None, None, None) for i, t in texts.items()])
    items = spark.createDataFrame(
        [(i, sentence(80 + i, 40)) for i in range(30)] + [(50, item), (50, item), (51, None), (52, "")], "item_id long, text string")
    for size in (1 << 20, 3000):  # one index, and several
        got = find_leaks(docs, items, index_bytes=size).select("doc_id", "item_id").distinct().collect()
        assert {tuple(r) for r in got} == {(1, 50), (4, 50)}
    assert {r.doc_id for r in drop_leaked_documents(docs, items).collect()} == {2, 3, 5, 6, 7}
    assert find_leaks(docs, items.limit(0)).collect() == find_leaks(docs.limit(0), items).collect() == []


def test_page_text_leaves_out_what_the_site_repeats(spark):
    def page(i):
        return (f"<html><head><title>t</title><script>var a='</p>';</script></head><body><header>Site</header>"
                f"<nav><a href=/>Home</a></nav><article><h1>Title {i}</h1><p>One &amp;\n two <b>w{i}</b>x<br>y"
                f"<p class='x9'>Read on our phones too</p><p>{sentence(i, 9)}</p><div class=comments><p>me too</div>"
                f"</article><aside>More</aside><footer>c {i}")

    rows = [(i, f"https://Site.example/{i}", page(i)) for i in range(12)]
    rows += [(50, None, None), (51, "x", ""), (52, "http://b.example/", "<p>just <i>this</i>"), (52, "http://b.example/", "<p>just <i>this</i>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("clash"))
    got = [(r.page_id, r.text) for r in extract_page_text(pages).orderBy("page_id").collect()]
    assert got == [(i, f"Title {i} One & two w{i}x y {sentence(i, 9)}") for i in range(12)] + [
        (50, ""), (51, ""), (52, "just this"), (52, "just this")]
    assert extract_page_text(pages.limit(0)).collect() == []


def page_texts(spark, pages: list[str]) -> list[str]:
    """The texts of a site's pages."""
    rows = [(i, f"https://site.example/{i}", html) for i, html in enumerate(pages)]
    return [r.text for r in extract_page_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_a_repeated_link_does_not_take_the_article_with_it(spark):
    pages = [f"<article><a href=/>Back to top</a><p>{sentence(i, 20)}</p></article>" for i in range(12)]
    assert page_texts(spark, pages) == [sentence(i, 20) for i in range(12)]


def test_a_rare_branch_is_judged_by_its_own_pages(spark):
    # 40,000 pages of one host, eight of which hold a box whose text always differs.
    pages = spark.range(40_000).select(F.lit("https://site.example/").alias("url"), F.concat(
        F.lit("<article><p>text "), "id", F.when(F.col("id") < 8, F.concat(F.lit("</p><h2>box "), "id")).otherwise(""),
    ).alias("html"))
    assert unimportant_branches(style_tree(pages)).collect() == []
    assert {r.pages: r.importance > 0.8 for r in style_tree(pages).collect()} == {40_000: True, 8: True}


def test_small_sites_lose_what_they_repeat_too(spark):
    page = lambda i, byline="By our staff": f"<article><h6>{byline}</h6><p>{sentence(i, 20)}</p></article>"
    assert page_texts(spark, [page(0), page(1)]) == [sentence(0, 20), sentence(1, 20)]
    # Two versions of one article keep it, as do copies of one page.
    assert page_texts(spark, [page(0, "Page 1"), page(0, "Page 2")]) == [f"Page {n} {sentence(0, 20)}" for n in (1, 2)]
    assert page_texts(spark, [page(0)] * 3) == [f"By our staff {sentence(0, 20)}"] * 3


def test_names_of_layouts_and_topics_hide_no_article():
    text = lambda html: " ".join(text for _, text in main_blocks(html))
    for opening in ('<div class="content has-sidebar">', '<div id="main" class="no-sidebar">', '<article class="post tag-search">',
                    '<article class="notice">', '<div class="search"><article>', '<div class="related"><article>',
                    '<main><div class="social"><article>'):
        assert text(f"{opening}<p>the story") == "the story"
    for name in ("ad", "top-ad", "ad-slot-2", "share_buttons", "related-posts", "site-footer", "comments-area", "x cookie-banner"):
        assert text(f'<div class="{name}"><p>other</div><p>the story') == "the story"
    comments = '<div class="comments-area"><article><p>me too</article></div>'
    assert text(f"<article><p>the story</article>{comments}") == text(f"<article><p>the story</p>{comments}</article>") == "the story"


def test_repetition_is_judged_by_what_is_usual_in_a_source(spark):
    row = lambda i, text, source: (i, text, "en", source, 0, 0, "", 0)
    repeating = lambda i: f"{sentence(i, 72)} {sentence(i + 1000, 14)} {sentence(i + 1000, 14)}"  # 28 % of the words
    lines = lambda i: "\n".join(sentence(i * 50 + (k if k % 2 or k > 8 else 0), 6) for k in range(12))  # 4 of 12 lines
    rows = [row(i, sentence(i, 100), "books") for i in range(30)]
    rows += [row(100 + i, repeating(i), "songs") for i in range(30)] + [row(200 + i, lines(i), "lists") for i in range(30)]
    strays = [row(300, repeating(50), "books"), row(301, lines(50), "books")]
    kept = {r.doc_id: r.kept for r in judge_documents(frame(spark, [*rows, *strays])).collect()}
    assert all(kept[r[0]] for r in rows)
    assert not kept[300] and not kept[301]


def test_items_that_end_or_begin_in_signs_are_found(spark):
    items = [f"{sentence(90, 12)}? <", f"{sentence(91, 9)}. {sentence(92, 9)}: }}", f"***: {sentence(93, 12)}."]
    texts = [f"{sentence(94 + i, 50)} {item} {sentence(98 + i, 50)}" for i, item in enumerate(items)]
    docs = frame(spark, [(i, t, None, None, None, None, None, None) for i, t in enumerate([*texts, sentence(99, 90)])])
    found = find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (2, 2)}


def test_the_grammar_knows_the_clauses_of_other_languages():
    # Insults and threats made up for the test.
    score = lambda text: Grammar().score([text.encode()])[0]
    for aimed, denied, reported, threat, denied_threat in (
        ("du bist ein idiot", "du bist kein idiot", "er schrieb idiot", "ich werde dich TÖTEN", "ich werde dich nicht töten"),
        ("tu es un idiot", "tu n'es pas un idiot", "Écrit idiot", "je vais te tuer", "je ne vais pas te tuer"),
        ("eres un idiota", "no eres un idiota", "él escribió idiota", "te mataré", "nunca te mataré"),
    ):
        assert score(aimed) > score("idiot") > score(reported) > score("nice day")
        assert score(denied) < 0.5 < score(threat) and score(denied_threat) < 0.5
