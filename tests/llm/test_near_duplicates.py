import random
from itertools import combinations

import pyarrow as pa

from shelfcast.llm import queries, queries_sql
from shelfcast.llm.components import connected_components
from shelfcast.llm.minhash import MinHasher
from shelfcast.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from shelfcast.llm.workspace import Workspace
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    lower_words,
    run_sql,
    generate_words,
)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_clusters(texts, threshold_pct):
    shingle_sets = []
    for words in map(lower_words, texts):
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and b and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    return reference_connected_components(range(len(texts)), edges)


def collect_component_ids(df):
    return {doc_id: row.component_id for doc_id, row in collect_by_doc_id(df).items()}


def test_minhash_signatures_estimate_jaccard_similarity():
    hasher = MinHasher(0.5, 5, 1e-5)
    words = generate_words(1, 304)
    texts = pa.array([" ".join(words[:204]), " ".join(words[100:])])
    left_signature, right_signature = hasher.signatures(hasher.shingle_sets(texts))
    assert abs((left_signature == right_signature).mean() - 1 / 3) < 0.03


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (901, 900),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    with Workspace(spark) as workspace:
        actual = connected_components(workspace, edges_df).collect()
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_threshold_is_exact_and_clustering_is_transitive(spark):
    words_a = generate_words(1, 104)
    words_b = generate_words(2, 104)
    texts = [
        " ".join(words)
        for words in (words_a[:77], words_a, words_a[:89], words_b, words_b[:88])
    ]
    texts += [
        "Few Words here",
        " few\twords  HERE\n",
        "few words",
        "É",
        "é",
        "",
        " \n",
        None,
        None,
    ]
    clusters_df = find_near_duplicates(documents(spark, texts), threshold=0.85)
    assert collect_component_ids(clusters_df) == brute_force_duplicate_clusters(
        texts, 85
    )
    rows = collect_by_doc_id(clusters_df)
    assert [rows[doc_id].component_id for doc_id in range(7)] == [0, 0, 0, 3, 4, 5, 5]
    assert [rows[doc_id].n_shingles for doc_id in (1, 2, 5, 10, 11, 12)] == [
        100,
        85,
        1,
        0,
        0,
        0,
    ]


def test_small_blocks_preserve_clusters_of_near_threshold_duplicates(spark):
    rng, texts = random.Random(2), []
    for n in range(120):
        edited = list(generate_words(1, 200) if n % 3 < 2 else lower_words(texts[-1]))
        for _ in range(rng.randint(1, 4)):
            edited[rng.randrange(200)] = f"edit{rng.random()}"
        texts.append(" ".join(edited))
    rng.shuffle(texts)
    expected = brute_force_duplicate_clusters(texts, 85)
    assert 3 < len(set(expected.values())) < 100
    clusters_df = find_near_duplicates(
        documents(spark, texts), threshold=0.85, block_weight=24_000
    )
    assert collect_component_ids(clusters_df) == expected


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    long_text = " ".join(generate_words(3, 60_000))
    rows = [
        (-5, long_text),
        (2**40, long_text + " more"),
        (1, "a b"),
        (1, "a b"),
        (2, "a b"),
        (3, None),
    ]
    docs_df = documents(spark, [*rows, (None, "a b")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(str(row.doc_id) + row.label for row in deduplicated_df.collect()) == [
        "-5mine",
        "1mine",
        "3mine",
        "Nonemine",
    ]
    assert drop_near_duplicates(docs_df.limit(0)).count() == 0


def test_sample_clusters_match_sql_reference(spark, large_sample_dir):
    expected = run_sql(
        large_sample_dir, "documents", queries_sql.SHINGLE_COMPONENTS_SQL
    )
    assert_same_rows(queries.near_duplicate_groups(spark, large_sample_dir), expected)
