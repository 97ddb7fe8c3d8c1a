"""Similarity joins against brute-force versions, with odd rows."""

import re

from socialake.llm.jaccard_join import _linked, document_prefixes, held_by_several, keep_one_per_group, similar_documents
from socialake.llm.line_dedup import repeated_lines, without_repeated_lines


def shingle_set(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def edited(text, place, word):
    words = text.split()
    words[place] = word
    return " ".join(words)


def test_groups_match_brute_force(documents, prose):
    base = [prose(120, seed) for seed in range(4)]
    texts = [*base, base[0], base[0].upper(), None, "", " \t", "one", "ONE", "one two", prose(5000, 77)]
    texts += [edited(base[i % 4], 7 * i % 120, f"new{i}") for i in range(30)]
    texts += [edited(edited(base[1], 10 * i, "x"), 10 * i + 5, "y") for i in range(10)]
    rows = [(i + 1, text, None, None) for i, text in enumerate(texts)]
    sets = {i: shingle_set(text, 3) for i, text, *_ in rows}
    group = {i: i for i in sets}
    for _ in rows:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 90 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(rows), 3, 90).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_one_document_of_a_group_stays(documents, prose):
    text = prose(80, 5)
    docs = documents([(3, text, "a", "s"), (1, text, "a", "s"), (2, prose(80, 6), "a", "s"), (None, text, "a", "s"), (4, None, None, None)])
    assert sorted(r.doc_id or 0 for r in keep_one_per_group(docs).collect()) == [0, 1, 2, 4]
    assert similar_documents(docs.limit(0)).count() == 0


def test_texts_under_one_id_are_judged_one_by_one(documents, prose):
    text, alone, near, other = prose(80, 5), prose(80, 6), edited(prose(80, 6), 40, "changed"), prose(80, 7)
    docs = documents([(1, text, "a", "s"), (1, text, "a", "s"), (2, text, "a", "s"), (2, alone, "a", "s"), (2, near, "a", "s"), (2, other, "a", "s"), (3, "", "a", "s"), (3, "", "a", "s")])
    kept = [(r.doc_id, r.text) for r in keep_one_per_group(docs).collect()]
    # The first text is under two shared ids; either keeps it.
    kept = [(1, body) if body == text else (doc_id, body) for doc_id, body in kept]
    assert sorted(kept) in (sorted([(1, text), (2, t), (2, other), (3, ""), (3, "")]) for t in (alone, near))
    lines = documents([(1, f"{text}\n{alone}", "a", "s"), (2, f"{text}\nfirst", "a", "s"), (2, f"second\n{alone}", "a", "s")])
    assert {r.text for r in without_repeated_lines(lines).collect()} == {f"{text}\n{alone}", f"{text}\nfirst", f"second\n{alone}"}


def test_repeated_lines_go_and_the_first_stays(documents, prose):
    line, other = prose(60, 8), prose(60, 9)
    near = edited(line, 30, "changed")
    docs = documents([(1, f"{line}\nshort line\n{other}", "x", "s"), (2, f"{near}\nshort line", "x", "s"), (3, f"{prose(9, 10)}\n{line}", "x", "s"), (4, None, "x", "s"), (5, "", "x", "s")])
    assert {tuple(r) for r in repeated_lines(docs).collect()} == {(2, 0), (2, 1), (3, 1)}
    texts = {r.doc_id: (r.text, r.removed_lines) for r in without_repeated_lines(docs).collect()}
    assert texts == {1: (f"{line}\nshort line\n{other}", 0), 2: ("", 2), 3: (prose(9, 10), 1), 4: (None, 0), 5: ("", 0)}


def test_repeated_lines_match_brute_force(documents, prose):
    base = [prose(n, n) for n in (5, 8, 40, 90)]
    lines = [*base, "", "two words", base[0], *[edited(base[i % 4], i % 5, f"w{i}") for i in range(12)], *[edited(base[3], 5 * i, "z") for i in range(12)], "Two  words", "two", "words two"]
    texts = ["\n".join(lines[i::6]) + "\n" * (i % 3) for i in range(6)] + [None, "", "\n\n", prose(20000, 3)]
    seen, expected = [], set()
    for doc_id, text in enumerate(texts):
        for at, line in enumerate((text or "").split("\n")):
            found = shingle_set(line, 5) if line.split() else set()
            if any(100 * len(found & other) >= 80 * len(found | other) for other in seen if found):
                expected.add((doc_id, at))
            seen.append(found)
    assert {tuple(r) for r in repeated_lines(documents([(i, text, None, None) for i, text in enumerate(texts)])).collect()} == expected
    assert expected
    assert without_repeated_lines(documents([(1, "a", None, None)]).limit(0)).count() == 0


def test_entries_move_once_to_be_counted(spark):
    entries = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "c"), (5, "a"), (6, "c")], "at long, item string")
    found = held_by_several(entries, "item")
    assert sorted(tuple(r) for r in found.collect()) == [(1, "a"), (2, "a"), (4, "c"), (5, "a"), (6, "c")]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and plan.count("Window ") == 1


def test_lines_are_compared_without_leaving_spark(documents, prose, monkeypatch):
    line = prose(60, 8)
    # Capitals other than A-Z count as they are; any other space parts words.
    docs = documents([(1, f"{line}\n\u00c9t\u00e9 One", "x", "s"), (2, f"{edited(line, 59, 'changed')}\n\u00e9t\u00e9 one", "x", "s"), (3, "\u00c9t\u00e9\t ONE\r", "x", "s")])

    def refuse(*args, **kwargs):
        raise AssertionError("rows were sent to Python")

    monkeypatch.setattr(type(docs), "mapInArrow", refuse)
    assert {tuple(r) for r in repeated_lines(docs).collect()} == {(2, 0), (3, 0)}


def test_a_pair_of_documents_moves_one_set(spark, documents, prose):
    docs = documents([(1, prose(80, 5), "a", "s"), (2, edited(prose(80, 5), 79, "changed"), "a", "s"), (3, prose(80, 6), "a", "s")])
    similar_documents(docs.limit(0))  # names a folder for checkpoints
    classes = document_prefixes(docs, 3, 90).withColumnRenamed("doc_id", "cid")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = _linked(spark.createDataFrame([(1, 2), (1, 3)], "a long, b long"), docs, classes, 3, 90)
        assert [tuple(r) for r in found.collect()] == [(1, 2)]
        assert found._jdf.queryExecution().sparkPlan().toString().count("SortMergeJoin") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
