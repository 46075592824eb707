import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from shelfcast.llm import parcels, short_seeds
from shelfcast.llm.chaining import (
    GAP_COST,
    SeedRun,
    score_chains,
    find_diagonal_runs,
    edit_distance,
)
from shelfcast.llm.passages import find_repeated_passages, remove_passages
from shelfcast.llm.queries import read_table, text_without_repeats
from shelfcast.llm.screening import is_candidate_passage
from shelfcast.llm.seed_search import _best_passage
from shelfcast.llm.seeds import MatchConfig
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    lower_words,
    read_sample_texts,
    generate_words,
)


def cut(spark, texts):
    docs_df = documents(
        spark, [" ".join(text) if isinstance(text, list) else text for text in texts]
    )
    passages_df = find_repeated_passages(docs_df)
    return remove_passages(docs_df, passages_df), passages_df


def get_covered_words(passages):
    return {
        (p.doc_id, p.first_word + offset)
        for p in passages
        for offset in range(p.n_words)
    }


def repeated_words(words_by_doc):
    """Find, by brute force, each (doc_id, position) in a 50-word window shared with an earlier document."""
    first_seen, repeated = {}, set()
    for doc_id, words in sorted(words_by_doc.items()):
        for start in range(len(words) - 49):
            if (
                first_seen.setdefault(tuple(words[start : start + 50]), doc_id)
                != doc_id
            ):
                repeated.update((doc_id, pos) for pos in range(start, start + 50))
    return repeated


def has_similar_passage(target, source):
    """Check by brute force for a span of 50+ words with matching endpoints and identity >= 0.8."""
    matches = [
        (i, j) for i, a in enumerate(target) for j, b in enumerate(source) if a == b
    ]
    span_pairs = (
        (target[i : k + 1], source[j : m + 1])
        for (i, j), (k, m) in combinations(matches, 2)
    )
    return any(
        len(a) >= 50 and 5 * edit_distance(a, b) <= max(len(a), len(b))
        for a, b in span_pairs
    )


def assert_no_long_missed_spans(missed):
    assert not [
        (doc_id, pos)
        for doc_id, pos in missed
        if all((doc_id, pos + i) in missed for i in range(12))
    ]


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
def test_edit_distance_matches_dynamic_programming_reference(target, source):
    row = list(range(len(source) + 1))
    for a in target:
        prev_row, row = row, [row[0] + 1]
        for j, b in enumerate(source):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
    assert edit_distance(target, source) == row[-1]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 300), st.integers(0, 300)), max_size=25))
def test_chain_scores_match_all_pairs_reference(matches):
    runs = find_diagonal_runs(
        matches + [(pos + 3, source_pos + 3) for pos, source_pos in matches[::2]], 12
    )
    expected = []
    for run in runs:
        gaps = [
            (run.at - prev.at - prev.reach, run.source_at - prev.source_at - prev.reach)
            for prev in runs
        ]
        gains = [
            score - GAP_COST * sum(gap)
            for score, gap in zip(expected, gaps)
            if min(gap) > 0
        ]
        expected.append(run.reach + 8 + max([0, *gains]))
    assert score_chains(runs, 8)[0] == pytest.approx(expected)


def apply_random_edits(rng, source, edit_rate, make_word):
    edited = list(source)
    for pos in sorted(
        rng.sample(range(len(source)), round(len(source) * edit_rate)), reverse=True
    ):
        edited[pos : pos + 1] = rng.choice(
            [[], [make_word()], [make_word(), source[pos]]]
        )
    return edited


def test_screening_has_no_false_negatives_and_few_false_positives():
    rng = random.Random(4)
    config = MatchConfig()
    pairs = []

    def generate_context_pair():
        source = rng.choices(range(30), k=rng.randint(0, 60))
        edited = apply_random_edits(
            rng, source, rng.uniform(0.1, 0.4), lambda: rng.randrange(30)
        )
        return (
            [*words, *rng.choices(range(30), k=120)][:120] for words in (edited, source)
        )

    for _ in range(600):
        pairs.append(
            [
                left[::-1] + right
                for left, right in zip(
                    generate_context_pair(), generate_context_pair(), strict=True
                )
            ]
        )
    is_passage = np.array(
        [any(_best_passage(*pair, SeedRun(120, 120, 0), config)) for pair in pairs]
    )
    is_candidate = is_candidate_passage(
        *np.array(pairs, np.uint8).swapaxes(0, 1), config
    )
    assert is_candidate[is_passage].all() and is_passage.sum() > 100
    assert is_candidate[~is_passage].mean() < 0.4


def test_repeated_passage_is_kept_only_in_first_document(spark):
    passage = generate_words(1, 50)
    short_passage = generate_words(2, 49)
    texts = [
        [
            *generate_words(100 + n, n),
            f"a{n}",
            *passage,
            f"b{n}",
            *generate_words(300 + n, 20),
        ]
        for n in range(90)
    ]
    texts += [
        [f"c{n}", *short_passage, f"d{n}", *generate_words(500 + n, 30)]
        for n in range(5)
    ]
    cleaned_df, passages_df = cut(spark, texts)
    for n, row in collect_by_doc_id(cleaned_df).items():
        original = " ".join(texts[n])
        assert row.text == (
            original.replace(" ".join(passage), "") if 0 < n < 90 else original
        )
    assert {row[4:] for row in passages_df.collect()} == {(50, 0, 1, 50, 1.0)}


def test_aligns_edited_passages_and_keeps_unrelated_words_between_matches(spark):
    source = generate_words(1, 400)
    unrelated = generate_words(2, 40)
    edited = [word.upper() if word.isascii() else word for word in source[100:250]]
    edited[5], edited[70] = "changed", "altered"
    edited[40:40] = ["two", "more"]
    del edited[110]
    spliced = [*source[:150], *unrelated, *source[190:]]
    swapped = [*source[300:], "kept", *source[:100]]
    cleaned_df, passages_df = cut(
        spark, [source, ["😀", *edited, "end"], spliced, swapped]
    )
    actual = {
        doc_id: row.text.split()
        for doc_id, row in collect_by_doc_id(cleaned_df).items()
    }
    assert actual == {0: source, 1: ["😀", "end"], 2: unrelated, 3: ["kept"]}
    fuzzy_match = passages_df.filter("doc_id = 1").first()
    assert (fuzzy_match.start, fuzzy_match.n_words, fuzzy_match.source_first_word) == (
        2,
        151,
        100,
    )
    assert fuzzy_match.identity == pytest.approx(1 - 5 / 151)


def test_finds_periodic_passages_and_multiple_copies_per_document(spark):
    periodic = generate_words(1, 7) * 12
    passage = generate_words(2, 60)
    texts = [
        ["a", *periodic],
        ["b", *periodic],
        passage,
        [*passage, "c", *passage],
        generate_words(3, 60) * 2,
    ]
    cleaned_df, _ = cut(spark, texts)
    actual = [
        row.text.split() for _, row in sorted(collect_by_doc_id(cleaned_df).items())
    ]
    assert actual == [texts[0], ["b"], passage, ["c"], texts[4]]


def test_finds_passage_when_earlier_documents_quote_all_its_parts(spark):
    passage = generate_words(1, 30) + ["la"] * 25 + generate_words(2, 35)
    quotes = [
        [*generate_words(100 + pos, 40), *passage[pos : pos + 30], f"q{pos}"]
        for pos in range(0, 61, 10)
    ]
    full_copies = [
        [*generate_words(200 + n, n), f"😀{n}", *passage, f"b{n}"] for n in range(15)
    ]
    cleaned_df, passages_df = cut(spark, quotes + full_copies)
    actual = [
        row.text.split() for _, row in sorted(collect_by_doc_id(cleaned_df).items())
    ]
    deduplicated = [
        [*generate_words(200 + n, n), f"😀{n}", f"b{n}"] for n in range(1, 15)
    ]
    assert actual == [*quotes, full_copies[0], *deduplicated]
    assert {row[4:] for row in passages_df.collect()} == {(90, len(quotes), 1, 90, 1.0)}


def test_finds_high_identity_passage_within_low_identity_chain(spark):
    source = generate_words(1, 600)
    edited = [
        f"x{pos}" if pos >= 120 and pos % 36 < 12 else word
        for pos, word in enumerate(source)
    ]
    edited[30], edited[60], edited[90] = "one", "two", "three"
    _, passages_df = cut(spark, [source, edited])
    assert set(range(120)) <= {
        word for _, word in get_covered_words(passages_df.collect())
    }
    assert passages_df.filter("identity < 0.8").isEmpty()


def test_concatenated_excerpts_retain_only_short_fragments_of_exact_repeats(spark):
    rng = random.Random(2)
    source = generate_words(1, 1_500)

    def sample_excerpt(max_length):
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(20, max_length)]

    texts = [sample_excerpt(45) + sample_excerpt(45) for _ in range(150)]
    texts += [
        sample_excerpt(120) + generate_words(n, 10) + sample_excerpt(120)
        for n in range(100, 160)
    ]
    _, passages_df = cut(spark, texts)
    repeated = repeated_words(dict(enumerate(texts)))
    assert len(repeated) > 3_000
    assert_no_long_missed_spans(repeated - get_covered_words(passages_df.collect()))


def test_single_word_run_is_fully_removed_in_few_passages(spark):
    cleaned_df, passages_df = cut(
        spark, [["a", *["la"] * 50, "b"], ["c", *["la"] * 1_000, "d"]]
    )
    assert collect_by_doc_id(cleaned_df)[1].text.split() == ["c", "d"]
    assert passages_df.count() < 40


def test_handles_nulls_duplicate_ids_and_empty_input(spark):
    long_text = " ".join(generate_words(1, 50_000))
    short_text = " ".join(generate_words(2, 80))
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text}\nend"),
        (4, f"{long_text}\nend"),
        (None, long_text),
    ]
    rows += [(5, short_text), (6, short_text), (6, "~ another text under the same id")]
    cleaned_df, _ = cut(spark, rows)
    assert cleaned_df.columns == documents(spark, []).columns
    actual = [(row.doc_id, row.text) for row in cleaned_df.collect()]
    expected = [*rows[:3], (4, "\nend"), (4, "\nend"), *rows[5:]]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert cut(spark, [])[0].count() == 0


def test_recall_is_high_at_five_percent_edit_rate(spark):
    rng = random.Random(1)
    sources = [generate_words(n, 120) for n in range(60)]
    edited = [
        ["x" if rng.random() < 0.05 else word for word in source] for source in sources
    ]
    _, passages_df = cut(spark, sources + edited)
    assert sum(row.n_words for row in passages_df.collect()) > 0.9 * 60 * 120


def test_short_edited_passage_detection_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(short_seeds, "_BUCKET_BYTES", 50_000)
    rng, texts = random.Random(3), {}
    for n in range(1, 301):
        source = [f"w{n}.{pos}" for pos in range(rng.randint(50, 100 if n % 2 else 55))]
        edited = list(source)
        n_edits = round(len(source) * rng.uniform(0.1, 0.2))
        for pos in sorted(rng.sample(range(len(source)), n_edits), reverse=True):
            edited[pos : pos + 1] = rng.choice([[], ["new"], ["new", source[pos]]])
        texts[-n] = [*generate_words(n, 15), *source, *generate_words(n + 300, 15)]
        texts[n] = [
            *generate_words(n + 600, n % 20),
            *edited,
            *generate_words(n + 900, n % 7),
        ]
    passages = cut(spark, [(n, " ".join(words)) for n, words in texts.items()])[
        1
    ].collect()
    expected = {n for n in range(1, 301) if has_similar_passage(texts[n], texts[-n])}
    assert 200 < len(expected) < 300
    assert {p.doc_id for p in passages} == expected
    for p in passages:
        span = texts[p.doc_id][p.first_word :][: p.n_words]
        source_span = texts[p.source_id][p.source_first_word :][: p.source_n_words]
        assert len(span) >= 50 and 5 * edit_distance(span, source_span) <= max(
            len(span), len(source_span)
        )


def test_fifty_word_passage_matches_with_ten_edits_anywhere_but_not_eleven(spark):
    edit_patterns = [
        [*range(4, 45, 5), 47],
        range(1, 11),
        range(20, 30),
        range(39, 49),
        range(1, 21, 2),
    ]
    edit_patterns.append(range(4, 48, 4))
    sources = [generate_words(n, 50) for n in range(len(edit_patterns))]
    copies = [
        ["x" if pos in edit_positions else word for pos, word in enumerate(source)]
        for source, edit_positions in zip(sources, edit_patterns, strict=True)
    ]
    cleaned_df, _ = cut(spark, sources + copies)
    actual = [
        row.text.split() for _, row in sorted(collect_by_doc_id(cleaned_df).items())
    ]
    assert actual == [*sources, [], [], [], [], [], copies[-1]]


def test_finds_passage_from_single_seed_pointing_to_source(spark):
    source = generate_words(1, 54)
    edited = ["x" if pos % 5 == 4 else word for pos, word in enumerate(source)]
    quotes = [
        [*generate_words(2, 40), *source[:25]],
        [*source[29:], *generate_words(3, 40)],
    ]
    _, passages_df = cut(spark, [*quotes, source, edited])
    assert [(p.doc_id, p.source_id, p.n_words) for p in passages_df.collect()] == [
        (3, 2, 54)
    ]


def test_finds_edited_copy_when_all_parts_of_source_are_quoted(spark):
    source = generate_words(1, 200)
    quotes = [
        [*generate_words(100 + pos, 40), *source[pos : pos + 30]]
        for pos in range(0, 180, 10)
    ]
    later_quotes = [
        [*generate_words(300 + pos, 40), *source[pos : pos + 30]]
        for pos in range(0, 200, 30)
    ]
    edited = ["x" if pos % 25 == 12 else word for pos, word in enumerate(source)]
    _, passages_df = cut(spark, [*quotes, source, *later_quotes, edited])
    assert [(p.source_id, p.n_words, p.identity) for p in passages_df.collect()] == [
        (18, 200, 0.96)
    ]


def test_recall_against_all_pairs_reference_with_shared_vocabulary(spark):
    rng = random.Random(5)
    vocabulary = generate_words(1, 400)

    def sample_words(count=1):
        return rng.choices(vocabulary, [1 / (5 + rank) for rank in range(400)], k=count)

    def sample_excerpt():
        start = rng.randrange(len(base_words) - 80)
        length = rng.choice([20, 35, 60, 70, 80])
        edit_rate = rng.uniform(0, 0.15)
        edited = apply_random_edits(
            rng,
            base_words[start : start + length],
            edit_rate,
            lambda: sample_words()[0],
        )
        return [*sample_words(15), *edited, *sample_words(15)]

    def get_trigrams(words):
        return set(zip(words, words[1:], words[2:]))

    def is_match(target, source):
        return len(
            get_trigrams(target) & get_trigrams(source)
        ) > 5 and has_similar_passage(target, source)

    base_words = sample_words(2_500)
    texts = [sample_excerpt() for _ in range(200)]
    expected = {
        n
        for n, words in enumerate(texts)
        if any(is_match(words, earlier) for earlier in texts[:n])
    }
    actual = {p.doc_id for p in cut(spark, texts)[1].collect()}
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 40


def test_finds_edited_single_word_run_despite_earlier_short_run(spark):
    texts = [
        [*generate_words(1, 40), *["la"] * 5],
        ["la"] * 55,
        [*["la"] * 30, "x", *["la"] * 20],
    ]
    assert collect_by_doc_id(cut(spark, texts)[0])[2].text == ""


def test_skewed_seed_is_split_across_partitions_without_changing_runs(
    spark, monkeypatch
):
    texts = [
        " ".join(generate_words(n, 30) + ["again"] * 33 + generate_words(n + 500, 30))
        for n in range(240)
    ]
    docs_df = documents(spark, texts).repartition(24)
    config = MatchConfig()
    passages_df = spark.createDataFrame(
        [], "doc_id long, source_id long, first_word int, n_words int"
    )
    extra_matches_df = spark.createDataFrame(
        [], "doc_id long, source_id long, at int, source_at int"
    )

    def collect_runs():
        rows = short_seeds.find_short_seed_runs(
            docs_df, passages_df, extra_matches_df, config
        ).collect()
        return sorted((row.doc_id, row.source_id, sorted(row.runs)) for row in rows)

    baseline_runs = collect_runs()
    assert {doc_id for doc_id, *_ in baseline_runs} == set(range(1, 240))
    monkeypatch.setattr(short_seeds, "_LANE_SEEDS", 900)
    monkeypatch.setattr(short_seeds, "_SAMPLED_SHARE", 0.5)
    assert collect_runs() == baseline_runs

    uncovered_df = docs_df.withColumn("covers", lit(None).cast("array<array<int>>"))
    partitioned_df = short_seeds._partition_seeds(uncovered_df, 8, config)
    recurrences = Counter()
    for partition_id, payload in partitioned_df.select(
        spark_partition_id(), "parcel"
    ).collect():
        recurrences[partition_id] += sum(
            shard % 2 for shard in parcels._open(payload)["shard"].to_pylist()
        )
    assert recurrences.total() >= 240 * 29
    assert max(recurrences.values()) < 0.35 * recurrences.total()


def test_sample_deduplication_removes_exact_repeats_and_only_high_identity_matches(
    spark, large_sample_dir
):
    texts = read_sample_texts(large_sample_dir)
    repeated = repeated_words({n: lower_words(text) for n, text in texts.items()})
    passages = find_repeated_passages(
        read_table(spark, large_sample_dir, "documents")
    ).collect()
    covered = get_covered_words(passages)
    assert len(covered & repeated) > 0.995 * len(repeated)
    assert_no_long_missed_spans(repeated - covered)
    for p in passages:
        span = lower_words(texts[p.doc_id][p.start : p.end])
        source_span = lower_words(texts[p.source_id])[p.source_first_word :][
            : p.source_n_words
        ]
        assert p.source_id < p.doc_id and len(span) == p.n_words >= 50
        assert edit_distance(span, source_span) <= 0.2 * max(
            len(span), len(source_span)
        )

    affected_ids = {passage.doc_id for passage in passages}
    for doc_id, row in collect_by_doc_id(
        text_without_repeats(spark, large_sample_dir)
    ).items():
        assert (
            (row.text != texts[doc_id])
            == (row.n_passages > 0)
            == (doc_id in affected_ids)
        )
        assert row.n_removed_chars == len(texts[doc_id]) - len(row.text)
