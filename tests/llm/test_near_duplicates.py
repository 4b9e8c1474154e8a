import random

import pytest

from filmloom.llm.graph import union_find
from filmloom.llm.jaccard_join import (
    DocumentSimilarity,
    drop_near_duplicates,
    similar_components,
    similar_pairs,
)
from filmloom.llm.line_dedup import LineSimilarity, remove_repeated_lines
from filmloom.sources.tables import literal_table
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    reference_components,
    reference_similar_pairs,
    prose,
    add_conflicting_columns,
)
from tests.support import index_by_key, records


def word_shingles(text, width=5):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def character_shingles(line):
    return {line[start : start + 10] for start in range(max(len(line) - 9, 1))}


def make_near_duplicate_clusters(rng, sizes=(4, 12, 30, 60, 110), members=25):
    """Generate randomly edited texts with exact duplicates, transitive matches and many pairs near any threshold."""
    texts = []
    for size in sizes:
        cluster = [prose(rng, size)]
        while len(cluster) < members:
            cluster.append(
                apply_random_edits(rng, rng.choice(cluster), rng.randrange(4)) or "gone"
            )
        texts += cluster
    rng.shuffle(texts)
    return texts


def test_union_find_handles_long_chain_star_and_self_loops(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
        (700, 700),
        (500, 999),
    ]
    components = union_find(literal_table(spark, edges, "node bigint, other bigint"))
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )
    assert dict(components.rows.collect()) == expected


@pytest.mark.parametrize(
    ("session", "percent", "width"), [("spark", 80, 5), ("shuffling_spark", 55, 2)]
)
def test_similar_components_match_brute_force(request, session, percent, width):
    rng = random.Random(percent)
    passage = prose(rng, 60)
    long_text = prose(rng, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *make_near_duplicate_clusters(rng),
        *(f"{passage} {prose(rng, rng.randrange(20))}" for _ in range(40)),
        *(" ".join(rng.choices("ab", k=rng.randrange(1, 40))) for _ in range(80)),
        *(" ".join(rng.choices("abcdefg", k=rng.randrange(1, 25))) for _ in range(60)),
        *[
            "WORD",
            "É",
            "é",
            long_text,
            apply_random_edits(rng, long_text, 300),
            long_text[:100_000],
        ],
    ]
    sets = [word_shingles(text, width) for text in texts]
    docs = add_conflicting_columns(
        documents(request.getfixturevalue(session), enumerate(texts))
    )
    actual = sorted(
        similar_components(docs, DocumentSimilarity(percent, width)).collect()
    )
    assert [tuple(row) for row in actual] == list(
        zip(range(len(sets)), map(len, sets), reference_components(sets, percent))
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    texts = list(dict.fromkeys(make_near_duplicate_clusters(random.Random(2))))
    texts += ["a b c d e f g h", "a b c d e f g h i"]
    sets = [word_shingles(text) for text in texts]
    actual = sorted(
        similar_pairs(documents(spark, enumerate(texts + texts[:20]))).collect()
    )
    expected = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in sorted(reference_similar_pairs(sets))
    ]
    assert [tuple(row) for row in actual] == expected and expected[-1][2] == 0.8


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    a, b, c = (prose(random.Random(seed), 60) for seed in range(3))
    rows = [
        (5, a),
        (None, a),
        (3, f"{a} x"),
        (7, b),
        (7, b),
        (7, c),
        (None, "alone"),
        (8, None),
        (9, None),
        (9, None),
    ]
    actual = records(
        drop_near_duplicates(add_conflicting_columns(documents(spark, rows)))
    )
    expected = [(3, f"{a} x"), (7, b), (7, c), (None, "alone"), (8, None), (9, None)]
    assert sorted(((row["doc_id"], row["text"]) for row in actual), key=repr) == sorted(
        expected, key=repr
    )
    assert {row[name] for row in actual for name in CONFLICTING_COLUMNS} == {"extra"}


def test_line_deduplication_matches_brute_force(shuffling_spark):
    rng = random.Random(3)
    lines = make_near_duplicate_clusters(rng, sizes=(1, 8, 15, 25, 40, 70), members=40)
    component_ids = reference_components([character_shingles(line) for line in lines])
    rows = [
        (start, "\n".join(lines[start : start + 6]))
        for start in range(0, len(lines), 6)
    ]
    high_recall_config = LineSimilarity(bands=16, rows=2)
    actual = index_by_key(
        remove_repeated_lines(documents(shuffling_spark, rows), high_recall_config),
        "doc_id",
    )
    for start, row in actual.items():
        expected_lines = [
            lines[i] for i in range(start, start + 6) if component_ids[i] == i
        ]
        assert (row["text"], row["n_removed"]) == (
            "\n".join(expected_lines),
            6 - len(expected_lines),
        )


def test_default_lsh_bands_have_high_recall_and_no_false_positives(spark):
    rng = random.Random(4)
    pairs = [
        (line := prose(rng, rng.randint(10, 60)), apply_random_edits(rng, line, 2))
        for _ in range(2000)
    ]
    actual = index_by_key(
        remove_repeated_lines(documents(spark, enumerate(map("\n".join, pairs)))),
        "doc_id",
    )
    expected = {
        i
        for i, pair in enumerate(pairs)
        if reference_similar_pairs([character_shingles(line) for line in pair])
    }
    removed = {doc_id for doc_id, row in actual.items() if row["n_removed"]}
    assert (
        len(expected) > 300
        and removed <= expected
        and len(removed) >= LineSimilarity().recall(0.8) * len(expected)
    )


def test_line_deduplication_handles_edge_case_rows(spark):
    long_text = prose(random.Random(5), 40_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, f"\n{long_text}!\n \nnew\nnew"),
        (None, "word"),
        (30, "x"),
        (30, "x"),
    ]
    actual = records(
        remove_repeated_lines(add_conflicting_columns(documents(spark, rows)))
    )
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, "\n \nnew"),
        (None, ""),
        (30, "x"),
        (30, "x"),
    ]
    assert sorted(((row["doc_id"], row["text"]) for row in actual), key=repr) == sorted(
        expected, key=repr
    )
    for row in actual:
        assert row["n_removed"] == {21: 2, None: 1}.get(row["doc_id"], 0)
        assert {row[name] for name in CONFLICTING_COLUMNS} == {"extra"}


@pytest.mark.parametrize(
    "operator", [similar_components, similar_pairs, remove_repeated_lines]
)
def test_empty_input(spark, operator):
    assert records(operator(documents(spark, []))) == []
