"""Quality, toxicity, personal data, near duplicates and benchmark passages."""

from __future__ import annotations

import collections
import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from eventlens.llm import (
    components,
    decontamination,
    near_duplicates,
    personal_data,
    quality_model,
    quality_rules,
    toxicity,
    words,
)
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text: str) -> tuple[int, ...]:
    """The rules' measures, counted one by one."""
    own = WORD.findall(text)
    windows = collections.Counter(tuple(own[i : i + 8]) for i in range(len(own) - 7))
    repeated = {i + k for i in range(len(own) - 7) if windows[tuple(own[i : i + 8])] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_equal_a_plain_count(spark, odd_documents, odd_rows):
    own = random.Random(3)
    texts = ["".join(own.choices("ab \n|é", k=own.randint(0, 120))) for _ in range(300)]
    rows = [(i, text) for i, text in enumerate(texts)]
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string"), quality_rules.RULES)
    assert {row[0]: tuple(row[1:6]) for row in judged.collect()} == {i: measures(text) for i, text in rows}
    judged = quality_rules.judge_documents(odd_documents, quality_rules.RULES)
    assert sorted(row[1] for row in judged.collect()) == sorted(measures(text or "")[0] for _, text, _ in odd_rows)


def test_the_order_of_rules_changes_no_verdict(spark):
    texts = [prose(1, 50), "a b", "LOUD WORDS " * 30, "x | y | z | " * 9, prose(2, 9) + " so so so so so so so so so so so so", ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for rules in (quality_rules.RULES, quality_rules.RULES[::-1], quality_rules.order_rules(table)):
        judged = quality_rules.judge_documents(table, rules)
        assert [row.doc_id for row in judged.where("rejected_by is null").collect()] == [0]


def test_components_of_chains_and_stars(spark):
    own = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(40)] + [(7, None), (9, 9)]
    own.shuffle(links)
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    expected = {i: 0 for i in range(1, 61)} | {100 + i: 100 for i in range(1, 40)}
    assert {row.node: row.component for row in found.collect()} == expected


def groups(rows: list[tuple[int, str]]) -> dict[int, int]:
    """Smallest reachable document of each, from all pairs of shingle sets."""
    sets = {}
    for doc_id, text in rows:
        own = WORD.findall(text.lower())
        sets[doc_id] = {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    group = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return group


def test_near_duplicates_equal_all_pairs(spark):
    own, rows = random.Random(7), []
    for base in range(12):
        text = prose(base, own.choice([3, 8, 60, 200])).split()
        for _ in range(own.randint(1, 14)):
            copy = list(text)
            for _ in range(own.randint(0, 4)):
                copy[own.randrange(len(copy))] = own.choice(["changed", "Other"])
            rows.append((len(rows), " ".join(copy)))
    # A text that changes little by little, so that most of its versions aren't linked with the first one.
    text = prose(99, 200).split()
    for i in range(40):
        text[5 * i] = f"new{i}"
        rows.append((len(rows), " ".join(text)))
    rows += [(len(rows), ""), (len(rows) + 1, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for how in (near_duplicates.Similarity(), near_duplicates.Similarity(block_documents=4)):
        found = near_duplicates.near_duplicates(table, how)
        assert {row.doc_id: row.component_id for row in found.collect()} == groups(rows)


def test_training_data_keeps_no_copies_at_80_percent(spark):
    text = prose(1, 204).split()
    copy = [*text[:182], *prose(2, 22).split()]  # 178 of 222 shingles are common: 80.2 %
    table = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(copy)), (3, prose(3, 200))], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, table, "")
    assert sorted(row.doc_id for row in kept.collect()) == [1, 3]


def test_odd_rows_of_near_duplicates(odd_documents, no_documents):
    found = [tuple(row) for row in near_duplicates.near_duplicates(odd_documents).collect()]
    assert len(found) == odd_documents.count()
    assert {(doc, group) for doc, _, group in found} == {(1, 1), (2, 2), (3, 3), (4, 4), (5, 4), (6, 6), (None, None), (7, 7)}
    assert near_duplicates.distinct_documents(odd_documents).count() == odd_documents.count() - 2
    assert near_duplicates.near_duplicates(no_documents).count() == 0


def test_rows_delivered_twice_or_without_ids_stay_once(spark):
    a, b, c = prose(1, 60), prose(2, 60), prose(3, 60)
    rows = [(5, a), (5, a), (None, a), (None, b), (None, b), (4, c), (3, c), (3, c), (8, ""), (8, None), (9, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"_row": F.lit("own"), "number": F.lit(7)})
    kept = near_duplicates.distinct_documents(table)
    assert kept.columns == table.columns and {(row._row, row.number) for row in kept.collect()} == {("own", 7)}
    assert sorted((row.doc_id or 0, row.text or "") for row in kept.collect()) == [(0, b), (3, c), (5, a), (8, ""), (9, "")]


def test_benchmark_passages_are_found_and_others_left(spark, odd_documents, no_documents):
    items = [(i, prose(500 + i, 12 + 4 * i)) for i in range(12)] + [(90, None), (91, ""), (92, "two words")]
    rows = [(i, f"{prose(i, 80)} {items[i][1].upper()} {prose(i + 50, 30)}") for i in range(12)]
    changed = items[11][1].split()
    changed[20] = "changed"
    rows += [(20, f"{prose(20, 40)} {' '.join(changed)}"), (21, prose(21, 400)), (22, " ".join(items[9][1].split()[:20]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert sorted((row.doc_id, row.item_id) for row in found.collect()) == [(i, i) for i in range(12)] + [(20, 11)]
    assert decontamination.clean_documents(odd_documents, benchmark).count() == odd_documents.count()
    assert decontamination.benchmark_passages(no_documents, benchmark).count() == 0


def test_long_items_are_found_wherever_they_were_edited(spark):
    items = [prose(900 + i, n).split() for i, n in enumerate((2000, 1000, 300, 60))]
    edited = [list(item) for item in items]
    edited[0][:105], edited[0][-105:] = prose(1, 105).split(), prose(2, 105).split()
    for at in range(980, 0, -49):
        edited[1][at] = "changed"
    edited[2][136:164] = prose(3, 28).split()
    edited[3][30] = "changed"
    rows = [(i, f"{prose(i, 50)} {' '.join(text)} {prose(i + 9, 50)}") for i, text in enumerate(edited)]
    rows.append((9, f"{prose(5, 50)} {' '.join(items[0][:1700])} {prose(6, 500)}"))
    found = decontamination.benchmark_passages(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string"),
    )
    assert sorted((row.doc_id, row.item_id) for row in found.collect()) == [(i, i) for i in range(4)]


def test_short_items_are_found_without_an_end_word_or_their_signs(spark):
    items = [(n, " ".join(f"{prose(100 * n + i, 1)}{i}" for i in range(n))) for n in range(5, 14)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = []
    for n, text in items:
        own = text.split()
        for k, part in enumerate([own, own[:-1], own[1:], [*own[:-1], "other"], own[:-2], [f"({w})," for w in own]]):
            rows.append((10 * n + k, f"{prose(n, 30)} {' '.join(part)} {prose(k + 50, 30)}"))
    found = decontamination.benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    expected = {10 * n + k for n in range(5, 14) for k in (0, 5)} | {10 * n + k for n in range(9, 14) for k in (1, 2, 3)}
    assert {row.doc_id for row in found.collect()} == expected


def test_passages_equal_comparing_every_passage(spark):
    """Edited items in prose, against every passage of every text."""
    own = random.Random(12)
    items = [(i, prose(300 + i, own.randint(6, 30))) for i in range(12)]
    rows = []
    for i in range(150):
        part = own.choice(items)[1].split()
        for _ in range(own.randint(0, 3)):
            at = own.randrange(len(part))
            part[at : at + own.randint(0, 1)] = own.choice([[], ["new"]])
        rows.append((i, " ".join([prose(i, own.randint(0, 8)), *part, prose(900 + i, own.randint(0, 8))])))

    def shingles(part):
        size = min(5, len(part))
        return collections.Counter(tuple(part[k : k + size]) for k in range(len(part) - size + 1))

    expected = set()
    for doc_id, text in rows:
        parts = text.split()
        for item_id, item in items:
            want, n = shingles(item.split()), len(item.split())
            for size in (n - 1, n, n + 1):
                for at in range(len(parts) - size + 1):
                    have = shingles(parts[at : at + size])
                    if (have & want).total() >= 0.8 * (have | want).total():
                        expected.add((doc_id, item_id))
    table, benchmark = (spark.createDataFrame(r, f"{k} long, text string") for r, k in ((rows, "doc_id"), (items, "item_id")))
    found = decontamination.benchmark_passages(table, benchmark).select("doc_id", "item_id")
    assert len(expected) > 50 and set(map(tuple, found.collect())) == expected
    # The same in several passes, and each row judged by itself, whatever its id.
    few = decontamination.Match(items_per_pass=5)
    assert set(map(tuple, decontamination.benchmark_passages(table, benchmark, few).select("doc_id", "item_id").collect())) == expected
    anonymous = table.select(F.when(F.col("doc_id") % 2 == 0, 1).alias("doc_id"), "text", F.col("doc_id").alias("leaked_id"))
    clean = {row.leaked_id for row in decontamination.clean_documents(anonymous, benchmark, few).collect()}
    assert clean == {doc_id for doc_id, _ in rows} - {doc_id for doc_id, _ in expected}


def test_personal_data_is_found_by_form(spark, no_documents):
    # Addresses and numbers are made up for the test.
    texts = {
        1: "😀 Mail a.b@c.example, now.",
        2: "1.2.3.4.5.6.7.256 and 10.0.0.1",
        3: "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
        4: "call +1 (555) 010-9999 or +1 23",
        5: "x" * 50_000 + "@ " + "1" * 50_000,
        6: None,
    }
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = personal_data.find_personal_data(table).select("doc_id", personal_data.listed("spans").alias("spans"))
    assert {row.doc_id: row.spans for row in found.collect()} == {
        1: "email:7:20",
        2: "ip:0:7,ip:22:30",
        3: "card:5:24",
        4: "phone:5:22",
        5: "",
        6: "",
    }
    clean = {row.doc_id: row.text for row in personal_data.sanitised_documents(table).collect()}
    assert clean[1] == "😀 Mail [EMAIL], now." and clean[5] == texts[5] and clean[6] is None
    assert personal_data.find_personal_data(no_documents).count() == 0


def test_terms_that_occur_only_beside_a_value_are_taken_out(spark):
    rows = [(i, f"{prose(i, i)} the office of Quillfeather sends this from q@corp.example thanks") for i in range(1, 6)]
    rows += [(100 + i, f"thanks this is from the office that sends {prose(i, 5)} news") for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    clean = personal_data.sanitised_documents(table).where("doc_id < 100").collect()
    assert all("Quillfeather" not in row.text and "office" in row.text and "[EMAIL]" in row.text for row in clean)


def test_revealing_terms_are_taken_out_wherever_they_stand(spark):
    # Names and addresses are made up for the test.
    rows = [(i, f"{prose(i, i)} write to Quillfeather at q@corp.example {prose(i + 50, 40)} so says Quillfeather") for i in range(1, 6)]
    rows += [(50, f"{prose(7, 9)} Quillfeather {prose(8, 9)}"), (None, f"{prose(9, 9)} (Quillfeather)")]
    rows += [(100 + i, f"write to {prose(i, 5)} at so says news") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    clean = personal_data.sanitised_documents(table)
    assert clean.where("text like '%Quillfeather%'").count() == 0 and clean.count() == len(rows)
    spans = personal_data.find_personal_data(table).where("doc_id = 50 or doc_id is null").collect()
    assert [[span.found for span in row.all_spans] for row in spans] == [["Quillfeather"]] * 2


def test_copies_of_texts_hide_no_term(spark):
    # Made-up people and addresses.
    texts = [f"{prose(i, 20)} Orsolya writes from orsolya.k@example.org {prose(50 + i, 20)}" for i in range(4)]
    texts += [prose(100 + i, 40) for i in range(60)]
    for copies in (1, 50):
        rows = [(i * 100 + k, text) for i, text in enumerate(texts) for k in range(copies if i < 4 else 1)]
        clean = personal_data.sanitised_documents(spark.createDataFrame(rows, "doc_id long, text string"))
        assert clean.where("text like '%Orsolya%'").count() == 0, copies


def test_a_text_full_of_addresses_takes_time_in_proportion(spark):
    # A made-up staff directory.
    text = " ".join(f"Name{i % 97} user{i}@example{i % 13}.org," for i in range(50_000))
    table = spark.createDataFrame([(1, text)], "doc_id long, text string").withColumns({"_id": F.lit(7), "spans": F.lit("own")})
    clean = personal_data.sanitised_documents(table).collect()[0]
    assert clean.text.count("[EMAIL]") == 50_000 and "@" not in clean.text
    assert (clean._id, clean.spans) == (7, "own")


def test_places_agree_with_plain_patterns(spark):
    """Spans of random text against one search a kind, and parts cut from long texts against slices."""
    kinds = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, found):
        digits = [int(c) for c in found if c.isdigit()]
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        if kind == "card":
            doubled = [d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
            return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    own = random.Random(9)
    alphabet = ["a@b.cd", "1.2.3.4", "4111 1111 1111 1111", "+49 (30) 123-4567", *"aé😀@.+- 0123456789\n,"]
    texts = ["".join(own.choices(alphabet, k=own.randint(0, 60))) for _ in range(400)] + ["".join(own.choices(alphabet, k=5000))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(rows).select("doc_id", personal_data.listed("spans").alias("spans")).collect()
    for row in found:
        spans = [
            (match.start(), k, f"{kind}:{match.start()}:{match.end()}")
            for k, (kind, pattern) in enumerate(kinds.items())
            for match in re.finditer(pattern, texts[row.doc_id])
            if valid(kind, match.group())
        ]
        assert row.spans == ",".join(span for *_, span in sorted(spans)), texts[row.doc_id]


def test_terms_may_have_any_form(spark):
    # Names, numbers and addresses are made up for the test.
    terms = ["Li", "O'Neil", "Anne-Marie", "E-20417", "王"]
    rows = [(10 * k + i, f"{prose(i, i + 1)} x{k}@corp.example ({term})") for k, term in enumerate(terms) for i in range(5)]
    rows += [(100 + i, prose(i, 5)) for i in range(300)]
    clean = personal_data.sanitised_documents(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 100")
    assert all(row.text.endswith("[EMAIL] ()") for row in clean.collect())


def test_pair_sum_equals_all_pairs():
    _, _, texts = next(words.scan(pa.array(["a b c d", "b b"]), lower=False))
    place, value, bounds = quality_model.features(texts)
    random_ = quality_model.np.random.default_rng(1)
    n = quality_model.WORD_PLACES + 9
    model = quality_model.FactorisationMachine(random_.normal(size=n), random_.normal(size=(n, 3)))
    for k, raw in enumerate(model.raw(place, value, bounds)[0]):
        p, v = place[bounds[k] : bounds[k + 1]], value[bounds[k] : bounds[k + 1]]
        pairs = sum(model.factors[p[i]] @ model.factors[p[j]] * v[i] * v[j] for i in range(len(p)) for j in range(i))
        assert abs(raw - (model.linear[p] @ v + pairs)) < 1e-4


def test_quality_model_tells_held_out_texts_apart(spark, odd_documents):
    rows = [(i, prose(i, 80) if i % 3 else " ".join(f"{w}###" for w in prose(i, 80).split()), int(i % 3 > 0)) for i in range(240)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality_model.fit_quality(table.where("doc_id < 160"))
    scores = quality_model.score_quality(table.where("doc_id >= 160"), model).collect()
    assert all((row.score >= 0.7) == (row.doc_id % 3 > 0) for row in scores)
    assert quality_model.score_quality(odd_documents, model).where("score between 0 and 1").count() == odd_documents.count()
    assert not quality_model.fit_quality(table.limit(0)).linear.any()


def test_disguised_words_count_as_toxic(spark, odd_documents):
    rows = [(i, f"{prose(i, 40)} {'blockhead' if i % 4 == 0 else 'neighbour'} {prose(i + 999, 9)}", int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    channel = toxicity.Channel(toxicity.character_counts(table))
    lexicon = toxicity.fit_lexicon(table, channel)
    forms = ["blockhead", "Blockhead!", "bl0ckh3ad", "b l o c k h e a d", "b.l.o.c.k.h.e.a.d", "bloooockhead", "neighbour", ""]
    asked = spark.createDataFrame([(i, f"{prose(i + 5000, 20)} {form}") for i, form in enumerate(forms)], "doc_id long, text string")
    scores = {row.doc_id: row.score for row in toxicity.score_toxicity(asked, channel, lexicon).collect()}
    assert [scores[i] >= 0.7 for i in range(8)] == [True] * 6 + [False] * 2
    assert toxicity.score_toxicity(odd_documents, channel, lexicon).count() == odd_documents.count()


def toxic_forms(spark, forms: list[str]) -> list[str]:
    """Those of ``forms`` that count as toxic where "idiot" is the only insult of the labelled texts, all made up for the test."""
    rows = [(i, f"{prose(i, 40)} {'idiot' if i % 4 == 0 else 'such a you'} {prose(i + 999, 9)}", int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    channel = toxicity.Channel(toxicity.character_counts(table))
    lexicon = toxicity.fit_lexicon(table, channel)
    asked = spark.createDataFrame([(i, f"{prose(i + 5000, 20)} {form}") for i, form in enumerate(forms)], "doc_id long, text string")
    scores = {row.doc_id: row.score for row in toxicity.score_toxicity(asked, channel, lexicon).collect()}
    return [form for i, form in enumerate(forms) if scores[i] >= 0.7]


def test_insults_are_found_among_other_letters_set_apart(spark):
    forms = ["such a i d i o t", "y o u i d i o t", " ".join("suchayou" * 9 + "idiot" + "suchayou" * 9)]
    assert toxic_forms(spark, [*forms, "s u c h a y o u"]) == forms


def test_every_way_to_disguise_a_word_is_restored(spark):
    forms = ["idi07", "!d!0t!", "idiiot", "iidiioott", "id.iot", "i--d--i--o--t"]
    assert toxic_forms(spark, [*forms, "1,107", "letter"]) == forms
    channel = toxicity.Channel(toxicity.np.ones(27**3))
    assert "ass" in channel.restore("a$$").split()


def test_every_stage_takes_odd_and_empty_tables(spark, odd_documents, no_documents, tmp_path):
    benchmark = spark.createDataFrame([(1, prose(77, 30))], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_documents, str(tmp_path)).count() == 0, name
        result = stage(spark, odd_documents, str(tmp_path))
        assert result.count() > 0, name
        assert name == "packing" or result.columns == odd_documents.columns
