import random
import re

import pytest

from filmloom.llm.decontamination import (
    ContaminationRule,
    decontaminate,
    find_contamination,
)
from filmloom.llm.suffix_automaton import SuffixAutomaton
from filmloom.sources.tables import literal_table
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, records


def benchmark(spark, items):
    return add_conflicting_columns(
        literal_table(spark, items, "item_id bigint, text string")
    )


def reference_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_matches(words, items, ngram_size):
    """Return (start, end, item_id) for every occurrence of a benchmark item's n-grams in ``words``."""
    matches = set()
    for item_id, item in items:
        width = min(ngram_size, len(item))
        ngrams = {
            tuple(item[start : start + width])
            for start in range(len(item) - width + 1)
            if width
        }
        matches |= {
            (i, i + width, item_id)
            for i in range(len(words))
            if tuple(words[i : i + width]) in ngrams
        }
    return matches


@pytest.mark.parametrize("seed", range(60))
def test_suffix_automaton_matches_brute_force_search(seed):
    rng = random.Random(seed)
    alphabet = "abc"[: rng.randint(1, 3)]
    ngram_size = rng.randint(1, 6)
    items = [
        (item_id, rng.choices(alphabet, k=rng.randrange(12)))
        for item_id in range(rng.randrange(7))
    ]
    automaton = SuffixAutomaton.of(items, ngram_size)
    for _ in range(20):
        words = rng.choices(alphabet * 4 + "z", k=30)
        ranges, ids, longest = automaton.scan(words)
        matches = reference_matches(words, items, ngram_size)
        assert (set(ranges), ids) == (
            {match[:2] for match in matches},
            {match[2] for match in matches},
        )
        substrings = [
            "".join(words[start:end]) for end in range(31) for start in range(end)
        ]
        assert longest == max(
            (len(s) for s in substrings for _, item in items if s in "".join(item)),
            default=0,
        )


@pytest.mark.parametrize("block_bytes", [2**20, 400])
def test_find_contamination_matches_brute_force_for_single_and_multiple_blocks(
    spark, block_bytes
):
    rng = random.Random(1)
    items = [
        (9, prose(rng, 30)),
        (10, prose(rng, 13)),
        (2, "Word"),
        (None, "no id"),
        (4, None),
        (5, "?!"),
    ]
    items += [(100, items[0][1]), items[1], (6, prose(rng, 90))]
    passages = [text[rng.randrange(40) :].upper() for _, text in items * 3 if text]
    passages += [text or "" for _, text in items]
    texts = [
        *EDGE_CASE_TEXTS,
        *(", ".join([prose(rng, 9 * k), *rng.sample(passages, 3)]) for k in range(60)),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (3, "word"),
        (99, f"{prose(rng, 100_000)} {items[0][1]}"),
    ]
    rule = ContaminationRule(block_bytes=block_bytes)
    actual = find_contamination(
        add_conflicting_columns(documents(spark, rows)), benchmark(spark, items), rule
    )
    assert "Exchange" not in get_physical_plan(actual)
    actual = records(actual)
    assert sorted(((row["doc_id"], row["text"]) for row in actual), key=repr) == sorted(
        rows, key=repr
    )
    for row in actual:
        words = reference_words(row["text"])
        matches = reference_matches(
            words, [(item_id, reference_words(text)) for item_id, text in items], 13
        )
        hit_indices = {i for start, end, _ in matches for i in range(start, end)}
        assert (row["n_words"], row["n_hit"]) == (len(words), len(hit_indices))
        assert row["item_ids"] == sorted(
            {str(item_id) for *_, item_id in matches if item_id is not None}
        )
        assert row["contaminated"] == (
            bool(hit_indices) and 20 * len(hit_indices) >= len(words)
        )
        assert reference_words(row["clean_text"]) == [
            word for i, word in enumerate(words) if i not in hit_indices
        ]


def test_drops_contaminated_documents_and_strips_matches_below_threshold(spark):
    rng = random.Random(2)
    item, filler = prose(rng, 13), prose(rng, 247)
    rows = [
        (1, f"{filler} {item}"),
        (2, f"É {filler} ({item})."),
        (3, None),
        (4, item.rpartition(" ")[0]),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    cleaned = decontaminate(docs, benchmark(spark, [(1, item)]))
    assert cleaned.columns == docs.columns and {
        row[name] for row in records(cleaned) for name in CONFLICTING_COLUMNS
    } == {"extra"}
    assert dict(cleaned.select("doc_id", "text").collect()) == {
        2: f"É {filler} ().",
        3: None,
        4: rows[3][1],
    }


def test_empty_tables(spark):
    assert (
        records(decontaminate(documents(spark, []), benchmark(spark, [(1, "a")]))) == []
    )
    assert (
        decontaminate(documents(spark, [(1, "a")]), benchmark(spark, [])).first().text
        == "a"
    )
