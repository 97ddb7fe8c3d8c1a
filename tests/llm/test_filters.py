"""Decontamination, addresses, surrogates, mixing and neighbours on small made-up rows."""

import re

import numpy as np

from socialake.llm.decontamination import contaminated
from socialake.llm.mixing import mix_sources, mixed_documents
from socialake.llm.neighbours import nearest_neighbours
from socialake.llm.surrogates import replace_personal_data
from socialake.llm.url_filter import judge_urls


def test_changed_numbers_are_found_and_mixed_ones_are_not(spark, documents):
    item = "if a train covers 120 km in 3 hours and then stops for 3 hours how far does it get in all"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "short question here")], "item_id long, text string")
    docs = documents([
        (1, "Intro. " + item.replace("120", "250").replace("3", "7") + " Outro.", None, None),
        (2, "Intro. " + item.replace("3 hours and", "5 hours and"), None, None),
        (3, "nothing of the kind stands here at all, not even close to it", None, None),
        (4, None, None, None), (5, "", None, None), (6, "a short question here too", None, None),
    ])
    found = {(r.doc_id, r.item_id): r.changed_values for r in contaminated(docs, benchmark).collect()}
    assert found == {(1, 1): 2, (6, 3): 0}


def test_copies_with_inserted_or_missing_words_are_found(spark, documents):
    start, end = "if a train covers 120 km in 3 hours on the first day of its trip", "and then it stops for exactly 3 hours how far does it get in all"
    benchmark = spark.createDataFrame([(1, f"{start} {end}")], "item_id long, text string")
    docs = documents([
        (1, f"{start} indeed {end}".replace("3", "7"), None, None), (2, f"{start} {end[4:]}".replace("3", "7"), None, None),
        (3, f"{start} {end.replace('3', '7')}", None, None),
    ])
    assert {(r.doc_id, r.changed_values) for r in contaminated(docs, benchmark).collect()} == {(1, 1), (2, 1)}


def test_longest_entry_decides(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "a.example.net", "/en/x")]
    urls = ["http://Sub.Example.NET/en/1?q", "http://example.net/de", "http://b.org/", None, "nothing", "ftp://a.example.net/en/xy", "http://example.net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {
        0: ("sub.example.net", "/en/1", "example.net/en/", "allow"), 1: ("example.net", "/de", "net/", "block"), 2: ("b.org", "/", None, "allow"),
        3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("a.example.net", "/en/xy", "a.example.net/en/x", "block"), 6: ("example.net", "", None, "allow"),
    }


def test_surrogates_are_distinct_and_consistent(documents):
    # The personal data here is made up for the test.
    docs = documents([(1, "Write to ann@mail.example.org or call +1 (375) 555-4393 now", None, None), (2, "ANN@mail.example.org, 10.1.2.3", None, None), (3, None, None, None), (4, "clean text", None, None)])
    rows = {r.doc_id: r for r in replace_personal_data(docs, "key").collect()}
    address = rows[1].text.split()[2]
    assert "ann@" not in rows[1].text and "4393" not in rows[1].text and rows[2].text.startswith(address + ", ")
    assert (rows[3].text, rows[4].text, rows[4].replaced, rows[1].replaced) == (None, "clean text", 0, 2)


def test_surrogates_never_run_out(documents):
    # The secrets and phone numbers here are made up for the test.
    secrets = ["password=***", "password=---", "password=пароль", "password=AKIA", *[f"token={i}" for i in range(10)]]
    docs = documents([(i, f"set {s} here", None, None) for i, s in enumerate(secrets)] + [(90, "call +13755554393 now", None, None), (91, "mail _@-.com now", None, None)])
    rows = {r.doc_id: r.text for r in replace_personal_data(docs, "key").collect()}
    new = [rows[i].split()[1].split("=", 1)[1] for i in range(len(secrets))]
    assert len(set(new)) == len(new) and not set(new) & {s.split("=")[1] for s in secrets}
    assert not set("пароль") <= set(new[2]) and rows[90].startswith("call +1") and "3755554393" not in rows[90] and "_@-.com now" != rows[91][5:]


def test_names_and_cards_keep_their_kind(documents):
    # The people and card numbers here are made up for the test.
    docs = documents([
        (1, "Mr John Smith came. Mr Smith sat. John Smith left, and Smith's hat stayed with John.", None, None),
        (2, "Mrs. Smith met Frau Anna McDonald; McDonald paid with 4111 1111 1111 1111 or 5500-0000-0000-0004.", None, None),
        (3, "John Smith is nobody here", None, None), (4, "господин Иван Петров и Петров", None, None),
    ])
    rows = {r.doc_id: (r.text, r.replaced) for r in replace_personal_data(docs, "key").collect()}
    given, family = rows[1][0].split()[1], rows[1][0].split()[2]
    assert rows[1] == (f"Mr {given} {family} came. Mr {family} sat. {given} {family} left, and {family}'s hat stayed with {given}.", 5)
    assert rows[2][0].startswith(f"Mrs. {family} met Frau ") and "McDonald" not in rows[2][0] and rows[2][1] == 5
    assert rows[3] == ("John Smith is nobody here", 0) and "Петров" not in rows[4][0] and "Иван" not in rows[4][0]
    for card in re.search(r"with ([0-9 ]{19}) or ([0-9-]{19})\.", rows[2][0]).groups():
        digits = [int(d) for d in card if d.isdigit()][::-1]
        assert sum(digits[::2] + [2 * d - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


def test_mix_meets_targets_and_repeats(documents, prose):
    docs = documents([(i, prose(20 + i % 50, i), None, ["a", "b", "c", None][i % 4]) for i in range(200)] + [(900, None, None, "a"), (901, "", None, None)])
    rows = mix_sources(docs).collect()
    taken = {}
    for r in rows:
        assert r.taken <= 3 * r.size
        taken[r.source, r.target] = taken.get((r.source, r.target), 0) + r.taken
    assert all(abs(words - target) <= 32 for (_, target), words in taken.items())
    assert {(r.doc_id, r.taken) for r in mix_sources(docs.repartition(7)).collect()} == {(r.doc_id, r.taken) for r in rows}
    assert all(len(r.text.split()) == r.taken for r in mixed_documents(docs).collect())
    assert mix_sources(docs.limit(0)).count() == 0


def test_small_sources_reach_their_targets_over_many_shards(documents, prose):
    rows = [(i, prose(15, i), None, "a") for i in range(100)] + [(1000 + i, prose(60, i), None, "b") for i in range(1000)]
    taken = {}
    for r in mix_sources(documents(rows), shard_words=1000).collect():
        taken[r.source, r.target] = taken.get((r.source, r.target), 0) + r.taken
    assert len(taken) == 2 and all(abs(words - target) <= 0.02 * target for (_, target), words in taken.items())


def test_mix_takes_every_row_by_itself(documents, prose):
    texts = [prose(40, 1), prose(40, 2), prose(40, 2), prose(64, 3)]
    docs = documents([(None, texts[0], None, "a"), (5, texts[1], None, "a"), (5, texts[2], None, "a"), (5, texts[3], None, "a"), (None, None, None, "a")])
    mixed = mixed_documents(docs.selectExpr("*", "'kept' AS name", "7 AS shard"), block=8)
    assert sorted(r.text for r in mixed.collect()) == sorted(texts)
    assert {(r.name, r.shard) for r in mixed.collect()} == {("kept", 7)}


def test_neighbours_reach_most_of_the_exact_ones(spark):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(2000, 32))
    data[7] = data[8]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)] + [(5001, None), (5002, [0.0] * 32), (5003, [float("nan")] * 32)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    exact = {q: set(np.argsort(np.where(np.arange(2000) == q, np.inf, ((data - data[q]) ** 2).sum(1)))[:10].tolist()) for q in range(0, 2000, 50)}
    assert np.mean([len(found[q] & exact[q]) / 10 for q in exact]) >= 0.9
