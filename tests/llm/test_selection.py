"""Mixing, URL verdicts, line templates and the page archive on small tables made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import random
import re
from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from fleetvitals.llm import line_templates, page_archive, source_mix, url_reputation


def test_targets_are_capped_and_the_excess_is_shared(spark):
    sources = spark.createDataFrame([("a", 10, 1), ("b", 1000, 1), ("c", 2000, 2), ("d", 0, 3)], "source string, size long, weight int")
    targets = {r["source"]: r["target"] for r in source_mix.source_targets(sources).collect()}
    assert (targets["a"], targets["d"], round(sum(targets.values()), 6)) == (30, 0, 3010)
    assert abs(2 * targets["b"] - targets["c"]) < 1e-6


def test_mix_takes_each_target_exactly_and_again(spark):
    docs = [(i, ["x", "y", None, ""][i % 4], " ".join(["w"] * (i % 7))) for i in range(200)] + [(500, "x", None), (501, "long", "w " * 5000)]
    docs = spark.createDataFrame(docs + docs[:3], "doc_id long, source string, text string")
    mixed = source_mix.mix_documents(docs)
    rows = mixed.collect()
    assert len(rows) == docs.count()
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert sum(r["taken"] for r in own) == round(own[0]["target"])
        assert sum(r["size"] for r in own) == own[0]["source_size"]
    assert sorted(map(str, rows)) == sorted(map(str, source_mix.mix_documents(docs.repartition(7)).collect()))
    assert source_mix.mix_documents(docs.limit(0)).count() == 0


def test_mix_holds_the_words_taken(spark):
    docs = [(i, ["x", "y", None][i % 3], " ".join(f"w{i}n{k}\n" for k in range(i % 7))) for i in range(60)] + [(500, "x", None), (501, "long", "w \t" * 900)]
    docs = spark.createDataFrame(docs + docs[:9], "doc_id long, source string, text string")
    rows = corpus_pipeline.mix_sources(spark, docs, "").collect()
    counts = source_mix.mix_documents(docs).where("taken > 0").collect()
    assert sorted(str(r[:6]) for r in rows) == sorted(str(r[:6]) for r in counts)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in rows:
        whole, rest = divmod(r["taken"], r["size"])
        text = texts[r["doc_id"]]
        assert r["text"].split() == text.split() * whole + text.split()[:rest]
        assert r["text"].startswith(text if whole else text[:1])
    assert any(r["taken"] % r["size"] for r in rows) and any(r["taken"] > r["size"] for r in rows)


def test_longest_rule_decides_and_reputation_decides_the_rest(spark):
    rules = [url_reputation.Rule("allow", "com"), url_reputation.Rule("block", "example.com", "/en/"), url_reputation.Rule("block", "net", "/es/")]
    urls = {
        1: "http://A.Example.COM/en/1?q", 2: "https://example.com/de/1#x", 3: "https://notexample.com/en/", 4: "http://a.net/es/1", 5: None,
        6: "no scheme", 7: "http://bad.org/1", 8: "http://good.org/1", 9: "http://new.org", 10: "http://com?x://y/", 11: "http://com/a b",
    }
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    outcomes = [("http://bad.org/x", True)] * 60 + [("http://good.org/x", False)] * 60 + [("http://fine.org/x", False)] * 60
    outcomes = spark.createDataFrame(outcomes, "url string, bad boolean")
    rows = {r["page_id"]: r for r in url_reputation.judge_urls(pages, rules, outcomes).collect()}
    assert {i: r["rule"] for i, r in rows.items()} == {
        1: "example.com/en/", 2: "com/", 3: "com/", 4: "net/es/", 5: None, 6: None, 7: None, 8: None, 9: None, 10: None, 11: "com/",
    }
    assert {i for i, r in rows.items() if r["verdict"] == "block"} == {1, 4, 7}
    assert (rows[1]["host"], rows[1]["path"], rows[5]["host"], rows[10]["host"], rows[10]["path"]) == ("a.example.com", "/en/1", "", "com", "")
    none = url_reputation.judge_urls(pages, rules, outcomes.limit(0))
    assert {r["page_id"] for r in none.where("verdict = 'block'").collect()} == {1, 4}


def test_suffixes_begin_at_a_label(spark):
    hosts = {"tesco.uk": "uk", "telecom.it": "it", "a.co.uk": "co.uk", "co.uk": "co.uk", "b.com": "com", "localhost": "localhost", "": ""}
    frame = spark.createDataFrame([(host,) for host in hosts], "host string")
    found = frame.select("host", F.regexp_extract("host", url_reputation.SUFFIX, 1)).collect()
    assert {host: suffix for host, suffix in found} == hosts


def test_recurring_lines_stay_in_their_first_document(spark):
    own = {i: " ".join(f"d{chr(97 + i)}{chr(97 + k)}x" for k in range(40)) for i in range(4)}
    passage = "this passage of the site is printed below every article that it has published since"
    docs = [
        (0, f"{own[0]}\n{passage} 2021\nshort line", "a"), (1, f"{passage} 2022\n{own[1]}\nshort line", "b"),
        (2, f"{own[2]}\n{passage.replace('printed', 'shown')} 2023", None), (3, own[3], "c"), (4, own[3], "c"), (5, None, "d"), (6, "", "e"), (None, passage, "f"),
    ]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lines string")
    rows = {r["doc_id"]: r for r in line_templates.drop_repeated_lines(docs).collect()}
    assert {i: r["n_dropped_lines"] for i, r in rows.items()} == {0: 0, 1: 2, 2: 1, 3: 0, 4: 0, 5: 0, 6: 0, None: 0}
    assert rows[1]["text"] == own[1] and rows[2]["text"] == own[2] and rows[4]["text"] == own[3]
    assert (rows[5]["text"], rows[6]["text"], rows[None]["text"]) == (None, "", passage)
    assert line_templates.drop_repeated_lines(docs.limit(0)).count() == 0


def _line(name, count):
    return " ".join(f"{name}{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(count))


def test_copies_lose_the_lines_that_their_original_loses(spark):
    passage, own = _line("p", 40), "\n".join(_line(name, 60) for name in "qrs")
    texts = {1: f"{_line('a', 60)}\n{passage}", 2: f"{own}\n{passage}", 3: f"{own}\n{passage}", 4: f"{own}\n{passage}\none more"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r["doc_id"]: r["text"] for r in line_templates.drop_repeated_lines(docs).collect()}
    assert rows == {1: texts[1], 2: own, 3: own, 4: f"{own}\none more"}


def test_short_documents_lose_shared_passages_too(spark):
    passage = _line("p", 40)
    texts = {1: f"{_line('a', 60)}\n{passage}", 2: f"{passage}\n{_line('b', 9)}", 3: passage}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r["doc_id"]: r["text"] for r in line_templates.drop_repeated_lines(docs).collect()}
    assert rows == {1: texts[1], 2: _line("b", 9), 3: ""}


def test_recurring_short_lines_and_lines_with_a_name_go(spark):
    texts = {
        i: f"{_line(f'own{name}', 30)}\nPosted by {name} at 10:0{i}\nShare  this article\nThis story was sent in by {name} on day {i} of the week"
        for i, name in enumerate(["Alice", "Bob", "Carol", "Dan"])
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in line_templates.drop_repeated_lines(docs).collect()}
    assert {i: r["text"] for i, r in rows.items()} == {i: text if i == 0 else text.split("\n")[0] for i, text in texts.items()}
    assert rows[3]["n_dropped_lines"] == 3


def test_rows_with_one_id_lose_only_their_own_lines(spark):
    shared = _line("p", 12)
    texts = [(1, f"{_line('a', 20)}\n{shared}"), (2, f"{shared}\n{_line('b', 20)}"), (2, f"{_line('c', 20)}\n{shared}"), (2, _line("d", 20))]
    rows = line_templates.drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(r["text"] for r in rows) == sorted([texts[0][1], _line("b", 20), _line("c", 20), _line("d", 20)])


def test_texts_that_lose_no_line_are_not_shuffled(spark):
    texts = [(i, _line(f"own{chr(97 + i % 26)}{chr(97 + i // 26)}", 300)) for i in range(400)]
    texts += [(1000 + i, f"{_line('p', 12)}\n{_line(f'last{chr(97 + i)}', 20)}") for i in range(3)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    changing, others = line_templates._apart(docs, F.col("doc_id"), spark.createDataFrame([(1001,), (1002,)], "id long"))
    found = {r["doc_id"] for r in changing.collect()}
    assert {1001, 1002} <= found and len(found) < 200
    assert found | {r["doc_id"] for r in others.collect()} == {i for i, _ in texts} and others.count() == len(texts) - len(found)
    rows = {r["doc_id"]: r["text"] for r in line_templates.drop_repeated_lines(docs).collect()}
    assert rows == dict(texts) | {i: _line(f"last{chr(97 + i - 1000)}", 20) for i in (1001, 1002)}


def _templates(line):
    """A line's templates in plain Python: its words with numbers masked, and one fifth at a time left open."""
    words = re.sub("[0-9]+", "#", line).split()
    edges = [len(words) * part // 5 for part in range(6)]
    if len(words) < 5:
        return {tuple(words)} if words else set()
    opened = [(i, *words[:2], *words[: edges[i]], None, *words[edges[i + 1] :]) for i in range(5)]
    return {(len(words), *template) for template in opened}


def test_dropped_lines_are_those_with_an_earlier_template(spark):
    rng = random.Random(3)
    common = [" ".join(rng.choices("abcdefgh", k=n)) for n in (1, 2, 4, 5, 7, 9, 10, 14, 23) for _ in range(3)]

    def changed(line):
        words = line.split()
        words[rng.randrange(len(words))] = rng.choice(["x", "17", "4"])
        return " ".join(words)

    # Each text's own long first line keeps it from being a copy of another.
    texts = {i: "\n".join([_line(f"own{chr(97 + i)}", 200), *map(changed, rng.sample(common, 6)), ""]) for i in range(20)}
    seen, expected = set(), {}
    for i, text in texts.items():
        lines = text.split("\n")
        expected[i] = "\n".join(line for line in lines if not _templates(line) & seen)
        seen |= set().union(*map(_templates, lines))
    rows = line_templates.drop_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == expected != texts


def test_archive_returns_every_page_from_standard_files(spark, workdir):
    page = "<p>Grüße</p>\r\n\r\nWARC/1.1\r\n" * 20
    pages = {3: page, 1: page, 2: "short", 4: "short", 5: None, 6: page + "x", 7: "", 8: "y" * 300_000}
    urls = {i: f"http://h/{i} a b?q= " for i in pages}
    rows = [(i, urls[i], html, "clash") for i, html in pages.items()]
    # A page's repeated row revisits it when its payload is long.
    frame = spark.createDataFrame([*rows, rows[1], rows[2]], "page_id long, url string, html string, digest string")
    archive, files = f"{workdir}/archive", f"{workdir}/warc"
    page_archive.write_archive(frame, archive)
    page_archive.write_warc(spark, archive, files)
    found = page_archive.read_warc(spark, files).collect()
    kinds = sorted((r["page_id"], r["record_type"], r["refers_to"]) for r in found)
    assert kinds == sorted([(i, "response", None) for i in (1, 2, 2, 4, 5, 6, 7, 8)] + [(1, "revisit", 1), (3, "revisit", 1)], key=str)
    for r in found:
        data = (pages[r["page_id"]] or "").encode()
        assert (bytes(r["payload"]), r["payload_digest"], r["payload_bytes"]) == (data, hashlib.sha256(data).hexdigest(), len(data))
        assert r["intact"] and r["url"] == urls[r["page_id"]]
        fields = dict(line.split(": ", 1) for line in r["header"].splitlines()[1:])
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= fields.keys()
    assert spark.read.parquet(f"{archive}/payloads").count() == 5
    data = b"".join(gzip.decompress(path.read_bytes()) for path in Path(files).glob("*.gz"))
    assert data.count(page.encode()) == 2

    page_archive.write_archive(frame.limit(0), f"{workdir}/none")
    page_archive.write_warc(spark, f"{workdir}/none", f"{workdir}/nothing")
    assert page_archive.read_warc(spark, f"{workdir}/nothing", with_payload=False).count() == 0
