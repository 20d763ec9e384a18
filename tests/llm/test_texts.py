"""Text operators on small tables. Insults, license lines and pages are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from fleetvitals.llm import decontamination, license_notices, line_quality, page_text, toxicity

SENTENCE = "the river runs past the old mill and the quiet town below the green hills. "


def test_disguised_insults_are_restored_and_scored(spark):
    docs = [(i, f"{SENTENCE * (i % 3 + 1)} number{'abcdefghij'[i % 10]} you are an idiot" if i % 4 == 0 else f"{SENTENCE} word{i}x") for i in range(80)]
    docs += [(100, "what an 1d10t you are"), (101, "an i d i o t again"), (102, "such an idiiiiot"), (103, None), (104, "")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)] + [(103, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, labels).collect()}
    assert {i for i, score in scores.items() if score >= 0.5} == {*range(0, 80, 4), 100, 101, 102}
    assert len(scores) == 85
    assert all(r["score"] < 0.5 for r in toxicity.score_toxicity(docs, labels.limit(0)).collect())


def test_doubled_broken_and_edge_spellings_are_restored(spark):
    # The insults and their spellings are made up for the test.
    text = f"{SENTENCE} you idiot and clown and loser and scum and trash "
    docs = spark.createDataFrame([(i, text * 5) for i in range(20)], "doc_id long, text string")
    speller = toxicity.Speller(toxicity.character_counts(docs), ["idi-", "idiot", "clown", "loser", "scum", "trash"])
    spellings = {
        "sscum": "scum", "ttrash": "trash", "id iot": "idiot", "cl own": "clown", "l, o, s, e, r": "loser", "!diot": "idiot", "!diot!": "idiot",
        "idio t": "idiot", "clow n": "clown", "tr a sh": "trash", "1d10t,": "idiot", "so,1dio7": "idiot", "l*ser": "loser", "s-c-u-m": "scum", "**idiiot**": "idiot",
    }
    assert {s: word for s, word in spellings.items() if word not in speller.words(f"you {s} and")} == {}
    assert speller.words("the old mill") >= {"the", "old", "mill"} and "theold" not in speller.words("the old mill")


def test_spellings_left_alone_could_not_have_mattered(spark):
    chance = np.random.default_rng(4)
    docs = spark.createDataFrame([(i, f"{SENTENCE} idiot clown loser scum stupid") for i in range(20)], "doc_id long, text string")
    counts = toxicity.character_counts(docs)
    wanted = {"idi-": 1.0, "idiot": 1.0, "clown": 1.0, "los-": 1.0, "scum": 1.0, "stup-": 1.0}
    model, careful, quick = toxicity.Model(wanted, 0.0), toxicity.Speller(counts), toxicity.Speller(counts, wanted)
    found = 0
    for _ in range(4000):
        letters = list(chance.choice(["idiot", "clown", "loser", "scum", "stupid", "mill", "river", "old"]))
        for _ in range(chance.integers(0, 4)):
            letters.insert(chance.integers(0, len(letters) + 1), chance.choice(list("!1|0*@$.-_,)aeiloscuu") + letters))
        token = "".join(letters)
        both = [model.facts(speller.words(token)) for speller in (careful, quick)]
        assert both[0] == both[1], token
        found += bool(both[0])
    assert found > 1000


def test_notices_are_found_with_edits_and_places(spark):
    texts = {1: "See: MIT License, mit-license", 2: "Licenced under the Apache Licence, version 2.0", 3: None, 4: "submit licenses", 5: "GNU General Public License"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in license_notices.license_labels(docs).collect()}
    assert (rows[1]["n_words"], rows[1]["n_base"], rows[1]["first_word"], rows[1]["last_word"]) == (5, 2, 1, 3)
    assert (rows[2]["base_labels"], rows[2]["labels"]) == ("", "apache") and 0.8 < rows[2]["score"] < 1
    assert (rows[3]["n_words"], rows[3]["first_word"], rows[3]["labels"], rows[3]["score"]) == (0, None, "", 0.0)
    assert rows[4]["labels"] == "" and rows[5]["base_labels"] == "gpl"


def test_items_are_found_inside_documents(spark):
    words = [f"w{i}" for i in range(300)]
    item = " ".join(words[:60])
    docs = {
        1: " ".join(words[100:200]) + f' "{item.upper()}" ' + " ".join(words[200:]), 2: " ".join(words[30:130]), 3: None, 4: "",
        5: item.replace("w30 ", "changed "), 6: "two words",
    }
    docs = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "Two words!")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["first_word"] for r in decontamination.find_leaks(docs, bench).collect()}
    assert found == {(1, 7): 100, (5, 7): 0, (6, 10): 0}
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0


def test_fingerprints_of_equal_windows_are_equal():
    tokens = np.random.default_rng(1).integers(0, 2**63, 50).astype(np.uint64)
    twice = np.concatenate([tokens, tokens])
    prints = decontamination._fingerprints(twice, np.array([0, 50]), 50)
    assert (prints[0] == prints[1]).all()


def test_poor_lines_go_before_documents_are_judged(spark):
    clean = "\n".join(" ".join(f"word{i}n{k}" for k in range(12)) + "." for i in range(6))
    docs = spark.createDataFrame(
        [(1, clean), (2, clean + "\nHome | News | About | Contact"), (3, " ".join(f"w{i}!!" for i in range(80))), (4, "too short"), (5, None), (6, "a b c " * 40)],
        "doc_id long, text string",
    )
    rows = {r["doc_id"]: r for r in line_quality.line_quality(docs).collect()}
    assert {i for i, r in rows.items() if r["kept"]} == {1, 2}
    assert rows[2]["clean_text"] == clean and rows[6]["n_repeat_words"] == 120 and rows[5]["n_words"] == 0


@pytest.mark.parametrize("wrap", ["<article>{}</article>", "<main class=text>{}</main>", "<div id='story'>{}</div>"])
def test_main_text_without_the_page_around_it(spark, wrap):
    def page(i):
        story = f"<h1>Title {i}</h1><p>First &amp; <b>best</b>\n part<br>of {i}<p>{SENTENCE * 5}<div class='comments'>Nice!</div>"
        return f"<head><title>x</title></head><body><nav><ul><li>Home<li>News</ul></nav><script>a='<p>'</script>{wrap.format(story)}<footer>End</footer>"

    pages = [(i, "http://h/1", page(i)) for i in range(4)] + [(9, None, None), (10, "http://h/2", "")]
    rows = {r["page_id"]: r for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert rows[2]["text"] == f"Title 2\n\nFirst & best part of 2\n\n{(SENTENCE * 5).strip()}"
    assert rows[2]["n_chars"] == len(rows[2]["text"]) and (rows[9]["text"], rows[10]["text"]) == ("", "")


def _extract(spark, pages):
    rows = [(number, "http://h/1", page) for number, page in enumerate(pages)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [row["text"] for row in sorted(found, key=lambda row: row["page_id"])]


def test_article_text_under_suspicious_names_stays(spark):
    page = (
        '<body><article id="post-{0}"><h2 id="search-engines">Search engines {0}</h2><section id="related-work"><p>Related {0}</p></section>'
        '<p class="notice-board">A notice board {0}</p><div class="cookie-notice">Accept</div><section class="comments"><p>Nice</p></section></article>'
    )
    assert _extract(spark, [page.format(i) for i in range(3)]) == [f"Search engines {i}\n\nRelated {i}\n\nA notice board {i}" for i in range(3)]


def test_the_wrapper_finds_articles_without_an_element_of_their_own(spark):
    page = "<body><div>All our pages: Home, News and much more that is the same everywhere</div><div><div>Introduction {0}</div><div><p>Story {0}<p>" + SENTENCE * 4 + "{0}</div></div>"
    texts = _extract(spark, [page.format(f"no {i}") for i in range(4)])
    assert texts == [f"Introduction no {i}\n\nStory no {i}\n\n{SENTENCE * 4}no {i}" for i in range(4)]
    # Without other pages to align it with, a page can't tell the site's text from its own.
    assert _extract(spark, [page.format("x")])[0].startswith("All our pages")


def test_deep_pages_and_hosts_of_many_shapes_are_read(spark):
    nested = "".join(f"<{tag}>t{i} " for i in range(25_000) for tag in ("div", "section"))
    assert _extract(spark, [nested])[0].split() == [f"t{i}" for i in range(25_000) for _ in range(2)]
    pages = [f"<body><article class='c{i}'>{''.join(f'<p>{i}</p><ul><li>x</ul>' if i >> k & 1 else '<pre>y</pre>' for k in range(9))}</article>" for i in range(400)]
    texts = _extract(spark, pages)
    assert all(len(text.split()) == 9 + i.bit_count() for i, text in enumerate(texts))
