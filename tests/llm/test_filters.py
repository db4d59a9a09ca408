"""Filters and classifiers against plain Python on small made-up rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from lakeworks.llm import additive_model, decontamination, identifiers, line_dedup, outliers
from lakeworks.llm.statistics import text_statistics
from tests.llm.conftest import LONG, sentence

SPACE = " \t\n\x0b\x0c\r"


def test_statistics_match_plain_counts(docs, spark):
    repeated = spark.createDataFrame([(99, "a b c d e f g h " * 3, None, None, 0, "", 0)], docs.schema)
    for row in text_statistics(docs.unionByName(repeated).withColumn("copy", F.col("text"))).collect():
        text = row["copy"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))


def test_outliers_are_rejected_and_ordinary_texts_kept(spark):
    rows = [(i, sentence(i, 60 + i % 50), "en", "s") for i in range(300)]
    rows += [(1000 + i, " ".join(w + "***" for w in sentence(i, 60).split()), "en", "s") for i in range(20)]
    judged = {r.doc_id: r for r in outliers.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(judged[i].kept for i in range(300))
    assert not any(judged[1000 + i].kept for i in range(20))


def test_rare_sources_are_judged_by_their_language_and_rare_languages_by_all(spark):
    rows = [(i, sentence(i, 60 + i % 50), "en", "large" if i % 2 else None) for i in range(300)]
    junk, plain = " ".join(w + "***" for w in sentence(1, 60).split()), sentence(400, 70)
    rare = [("en", "rare"), ("xx", "large"), (None, None)]
    rows += [(1000 + i, junk, *cell) for i, cell in enumerate(rare)] + [(2000 + i, plain, *cell) for i, cell in enumerate(rare)]
    judged = outliers.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(judged) == len(rows)
    assert {r.doc_id for r in judged if not r.kept} == {1000, 1001, 1002}


def test_rules_on_odd_rows(docs, no_docs):
    judged = {r.doc_id: r for r in outliers.quality_rules(docs).collect()}
    assert len(judged) == docs.count()
    assert judged[0].base_failed and judged[1].base_failed and not judged[8].base_failed
    assert outliers.quality_rules(no_docs).count() == 0


def test_classifier_learns_a_rule_it_did_not_see_the_rows_of(spark, no_docs):
    rows = [(i, " ".join(w + "##" * (i % 2) for w in sentence(i, 40 + i % 30).split())) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(400)], "doc_id long, quality int")
    scores = additive_model.quality_scores(docs, additive_model.train_quality_model(docs, labels)).collect()
    assert len(scores) == 402 and all(0 <= r.score <= 1 for r in scores)
    held_out = [r for r in scores if r.held_out and r.doc_id < 400]
    assert len(held_out) > 80 and all(r.predicted == 1 - r.doc_id % 2 for r in held_out)
    untrained = additive_model.fit(np.zeros((0, 8)), np.zeros(0))
    assert {r.score for r in additive_model.quality_scores(docs, untrained).collect()} == {0.5}
    assert additive_model.quality_scores(no_docs, untrained).count() == 0


def test_shared_lines_stay_in_the_largest_document(docs, texts, no_docs):
    got = {r.doc_id: r for r in line_dedup.without_shared_lines(docs).collect()}
    last = max(i for i, text in texts.items() if LONG in text.lower())
    for i, text in texts.items():
        lines = text.split("\n")
        kept = [line for line in lines if i == last or line.strip(SPACE).lower() != LONG]
        assert (got[i].text or "", got[i].bucket) == ("\n".join(kept), 1)
        assert got[i].n_chars == (len(got[i].text) if len(kept) < len(lines) else 0)
    assert line_dedup.line_keep_bitmaps(no_docs).count() == 0


def test_lines_of_repeated_ids_and_columns_of_any_name(spark):
    schema = "doc_id long, text string, row int, keep int, n_dropped int, _id int, version int, kept int"
    texts = [(i, f"first {i}\n{LONG}") for i in range(5)] + [(0, f"{LONG}\nsecond"), (0, "keep me\nand me"), (None, LONG), (3, None)]
    rows = [(*row, 1, 2, 3, 4, 5, 6) for row in texts]
    got = sorted(map(tuple, line_dedup.without_shared_lines(spark.createDataFrame(rows, schema)).collect()), key=str)
    expected = [(i, text if i in (None, 4) or text is None else text.replace(LONG, "").strip("\n")) for i, text in texts]
    assert got == sorted([(*row, 1, 2, 3, 4, 5, 6) for row in expected], key=str)


def test_identifiers_of_repeated_rows(spark):
    # Made-up address, at the same place in two equal rows and elsewhere in a shorter text of the same id.
    rows = [(1, "mail ana@example.com now"), (1, "mail ana@example.com now"), (1, "a@b.cd"), (None, "a@b.cd")]
    found = identifiers.find_identifiers(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.kind, r.start, r.end) for r in found] == [(1, "email", 5, 20)]


def test_documents_are_not_shuffled_by_cell(docs):
    plan = outliers.quality_rules(docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [cell" in plan and "SortMergeJoin [cell" not in plan


def test_a_line_of_one_key_spanning_partitions(spark):
    docs = spark.createDataFrame([(i, LONG) for i in range(500)], "doc_id long, text string").repartition(5)
    dropped = line_dedup.line_keep_bitmaps(docs)
    assert sorted(r.doc_id for r in dropped.collect()) == list(range(499))


def test_benchmark_passages_are_found(spark, docs, no_docs):
    items = [(1, sentence(50, 20)), (2, "Two Words"), (3, None), (4, "...")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = [(100, f"Start. {sentence(50, 20).upper()} end"), (101, " ".join(sentence(50, 20).split()[:12])), (102, "two, words")]
    more = spark.createDataFrame(found, "doc_id long, text string")
    report = decontamination.decontamination_report(docs.select("doc_id", "text").unionByName(more), benchmark)
    hits = {r.doc_id: (r.n_hit, r.n_items) for r in report.filter("contaminated").collect()}
    assert hits == {100: (20, 1), 102: (2, 1)}
    assert decontamination.decontamination_report(docs, benchmark.limit(0)).filter("contaminated").count() == 0
    assert decontamination.decontamination_report(no_docs, benchmark).count() == 0


def test_windows_are_found_at_every_place(spark):
    # Items of 13 words and fewer, each at all places that the steps of the scan can treat differently.
    items = [(size, sentence(200 + size, size)) for size in (1, 2, 6, 12, 13)]
    texts = [f"{sentence(90, before)} {item} {sentence(91, after)}" for before in range(15) for after in (0, 1, 20) for _, item in items]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    report = {r.doc_id: (r.n_hit, r.n_items) for r in decontamination.decontamination_report(docs, benchmark).collect()}
    assert report == {i: (items[i % 5][0], 1) for i in range(len(texts))}


def test_identifiers_by_pattern_and_by_context(spark, no_docs):
    # Made-up identifiers. The context "write to" introduces addresses, then one without a dot.
    rows = [(i, f"é. please write to user{i}@mail{i}.example.com today") for i in range(8)]
    rows += [(20, "please write to user20@intranet today"), (21, "card 4111 1111 1111 1111, ip 10.0.0.1 and 300.1.1.1"), (22, None)]
    found = identifiers.find_identifiers(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows)
    assert all(texts[r.doc_id][r.start : r.end] == r.found for r in found)
    assert {(r.kind, r.found) for r in found if r.doc_id == 21} == {("card", "4111 1111 1111 1111"), ("ip", "10.0.0.1")}
    assert [(r.doc_id, r.kind, r.found) for r in found if r.learned] == [(20, "email", "user20@intranet")]
    assert identifiers.find_identifiers(no_docs).count() == 0


def test_texts_are_read_once_for_all_fixed_patterns(spark, tmp_path):
    # Made-up identifiers: several kinds in one text, near misses, and texts without any.
    card = "4111 1111 1111 1111"
    texts = ["", None, " \n", "no digits", f"\U0001f600 +1 (555) 123-4567\tcard 12 {card}\nana@example.com, 10.0.0.1", "1.2.3 a@b +1 4111", f"x{card} {card}"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/texts")
    found = identifiers.fixed_identifiers(spark.read.parquet(f"{tmp_path}/texts"))
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    rows = found.orderBy("doc_id", "start").collect()
    assert all(texts[r.doc_id][r.start : r.end] == r.found for r in rows)
    assert [(r.doc_id, r.kind, r.found) for r in rows] == [
        (4, "phone", "+1 (555) 123-4567"), (4, "email", "ana@example.com"), (4, "ip", "10.0.0.1"),
    ]


def test_learned_identifiers_have_places_after_any_white_space(spark):
    # Made-up addresses. Words with digits, wide characters and white space of all kinds come before the last one.
    rows = [(i, f"please write to user{i}@mail{i}.example.com today") for i in range(8)]
    rows += [(20, "\U0001f600 12\ta1b\n\n\u00e93 \u00a0please write\x0bto \r\nuser20@intranet\fand no more")]
    found = identifiers.find_identifiers(spark.createDataFrame(rows, "doc_id long, text string")).filter("learned").collect()
    assert [(r.doc_id, r.found, rows[-1][1][r.start : r.end]) for r in found] == [(20, "user20@intranet", "user20@intranet")]


def test_labels_introduce_identifiers_after_varying_words(spark):
    # Made-up identifiers after labels; no two words before them occur twice.
    rows = [(i, f"{sentence(i, 5)} {'foo' * i} Email: user{i}@mail{i}.example.com") for i in range(1, 8)]
    rows += [(10 + i, f"{'bar' * i} mail2=user{i}@mail{i}.example.org") for i in range(1, 8)]
    rows += [(20, "baz email: user20@intranet"), (21, "email: user21@intranet, gone"), (22, "qux mail3=user22@intranet")]
    rows += [(23, "mail4: user23@intranet"), (24, "quux note: user24@intranet"), (25, "see (email:user25@intranet)")]
    found = identifiers.find_identifiers(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows)
    assert all(texts[r.doc_id][r.start : r.end] == r.found for r in found)
    learned = sorted((r.doc_id, r.kind, r.found) for r in found if r.learned)
    assert learned == [(i, "email", f"user{i}@intranet") for i in (20, 21, 22, 25)]


def test_lines_past_the_first_64_are_dropped(spark):
    # Made-up texts: line 70 is shared by all, and lines around it are blank or short.
    texts = {i: "\n".join([f"{i}"] * 69 + ["", LONG, "", f"end {i}", ""]) for i in range(5)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {row["doc_id"]: row["text"] for row in line_dedup.without_shared_lines(docs).collect()}
    assert got == {i: text if i == 4 else text.replace(f"{LONG}\n", "") for i, text in texts.items()}


def test_texts_stay_out_of_python_when_lines_are_taken_out(spark, docs, capsys):
    line_dedup.without_shared_lines(docs).explain()
    assert "Python" not in capsys.readouterr().out
