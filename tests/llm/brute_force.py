"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
import string
import struct
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import groupby, product

import numpy as np
from tokenizers import Tokenizer

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def shingle_set(text, width):
    words = words_of((text or "").translate(_LOWER))
    return set(sliding_windows(words, min(width, len(words)))) if words else set()


def similarity_components(texts, width, threshold):
    """Return, for each text, the smallest index in its connected component of the Jaccard similarity graph."""
    shingle_sets = [shingle_set(text, width) for text in texts]
    parents = list(range(len(texts)))
    postings = defaultdict(list)

    def find_root(index):
        while parents[index] != index:
            index = parents[index]
        return index

    min_jaccard = Fraction(str(threshold))
    for index, shingles in enumerate(shingle_sets):
        for other, overlap in Counter(
            other for shingle in shingles for other in postings[shingle]
        ).items():
            if overlap * min_jaccard.denominator >= min_jaccard.numerator * (
                len(shingles) + len(shingle_sets[other]) - overlap
            ):
                low, high = sorted((find_root(index), find_root(other)))
                parents[high] = low
        for shingle in shingles:
            postings[shingle].append(index)
    return [find_root(index) for index in range(len(texts))]


def jaccard_components(documents, width, threshold):
    components = similarity_components(
        [text for _, text in documents], width, threshold
    )
    ids_by_component = defaultdict(list)
    for (doc_id, _), component in zip(documents, components, strict=True):
        ids_by_component[component] += [] if doc_id is None else [doc_id]
    return [
        (
            doc_id,
            len(shingle_set(text, width)),
            min(ids_by_component[component], default=None),
        )
        for (doc_id, text), component in zip(documents, components, strict=True)
    ]


def split_paragraphs(text, min_words):
    def merge_short_chunks(chunks, group_key=lambda chunk: None):
        for (is_long, _), run in groupby(
            chunks, lambda chunk: (len(words_of(chunk)) >= min_words, group_key(chunk))
        ):
            yield from run if is_long else ["\n".join(run)]

    return merge_short_chunks(
        merge_short_chunks(
            (text or "").split("\n"), group_key=lambda line: not words_of(line)
        )
    )


def words_after_dedup(
    documents, min_words, width=5, threshold=0.8, within_documents=False
):
    """Return the words left after deduplication, keyed by document id. Ids must be unique."""
    paragraphs = [
        (doc_id, para)
        for doc_id, text in sorted(documents)
        for para in split_paragraphs(text, min_words)
    ]
    long_indices = [
        index
        for index, (_, para) in enumerate(paragraphs)
        if len(words_of(para)) >= min_words
    ]
    components = similarity_components(
        [paragraphs[index][1] for index in long_indices], width, threshold
    )
    removed_indices = {
        index for i, index in enumerate(long_indices) if components[i] != i
    }
    corpus = [
        (id, word, index in removed_indices)
        for index, (id, para) in enumerate(paragraphs)
        for word in words_of(para)
    ]
    doc_ids, words, removed_mask = zip(*corpus, strict=True)
    windows = {
        n: window
        for n, window in enumerate(sliding_windows(words, min_words))
        if doc_ids[n] == doc_ids[n + min_words - 1]
    }
    first_starts = {
        window: start
        for start, window in reversed(windows.items())
        if not any(removed_mask[start : start + min_words])
    }
    duplicates = {
        n: first_starts[window]
        for n, window in windows.items()
        if abs(first_starts.get(window, n) - n) >= min_words
    }
    duplicates = {
        n: first
        for n, first in duplicates.items()
        if within_documents or doc_ids[n] != doc_ids[first]
    }

    def covered_positions(starts):
        return {start + offset for start in starts for offset in range(min_words)}

    candidate_positions = covered_positions(duplicates)
    removed_positions = covered_positions(
        start
        for start, first in duplicates.items()
        if candidate_positions.isdisjoint(covered_positions([first]))
    )
    remaining_words = {doc_id: [] for doc_id, _ in documents}
    for position, (doc_id, word, is_removed) in enumerate(corpus):
        remaining_words[doc_id] += (
            [] if is_removed or position in removed_positions else [word]
        )
    return remaining_words


def rule_statistics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = sliding_windows(words, 3)
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def contaminated_word_positions(
    text, benchmark_items, window_words, shingle_words, min_percent
):
    """Return the word positions in spans that match at least `min_percent` of a benchmark window's shingles.

    A shingle only matches if it is at the same offset in the span and the window.
    """
    words, positions = words_of(text), set()
    for item in map(words_of, benchmark_items):
        for window in sliding_windows(item, min(window_words, len(item))):
            shingles = sliding_windows(window, min(shingle_words, len(window)))
            for start, span in enumerate(sliding_windows(words, len(window))):
                n_matches = sum(
                    a == b
                    for a, b in zip(
                        shingles, sliding_windows(span, len(shingles[0])), strict=True
                    )
                )
                positions |= (
                    set(range(start, start + len(window)))
                    if 100 * n_matches >= min_percent * len(shingles)
                    else set()
                )
    return positions


@cache
def _tokenizer(file):
    return Tokenizer.from_file(file)


def token_ids(texts, file, eos_token_id=1):
    encodings = _tokenizer(file).encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_token_id] for encoding in encodings]


def checksum(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def best_fit_loads(sizes, capacity, max_open_bins):
    """Run best-fit bin packing over a list of open bins and return each item's offset within its bin."""
    loads, offsets = [], []
    for size in sizes:
        load = max((load for load in loads if load + size <= capacity), default=0)
        if load:
            loads.remove(load)
        elif len(loads) == max_open_bins and size < capacity:
            loads.remove(max(loads))
        loads += [load + size] if load + size < capacity else []
        offsets.append(load)
    return offsets


def isolation_scores(sample, points, trees, tree_rows):
    """Return isolation forest anomaly scores, splitting the sample and points together instead of storing trees."""
    rng = np.random.default_rng(1)
    max_depth = np.log2(tree_rows)

    def average_path_length(count):
        return 2 * sum(1 / n for n in range(1, count)) - 2 * (count - 1) / count

    def path_lengths(rows, node_points, depth):
        if depth >= max_depth or len(rows) < 2:
            return depth + average_path_length(len(rows))
        feature = rng.integers(rows.shape[1])
        split_value = rng.uniform(rows[:, feature].min(), rows[:, feature].max())
        result = np.empty(len(node_points))
        for compare in (np.less, np.greater_equal):
            mask = compare(node_points[:, feature], split_value)
            result[mask] = path_lengths(
                rows[compare(rows[:, feature], split_value)],
                node_points[mask],
                depth + 1,
            )
        return result

    lengths = [
        path_lengths(rng.permutation(sample)[:tree_rows], points, 0)
        for _ in range(trees)
    ]
    return 2 ** (-np.mean(lengths, axis=0) / average_path_length(tree_rows))


def discriminant_scores(rows, labels, points, pooling, shrinkage):
    rows_by_class = [rows[labels == label] for label in (0, 1)]
    pooled_cov = sum(
        len(class_rows) * np.cov(class_rows.T, bias=True)
        for class_rows in rows_by_class
    ) / len(rows)

    def log_joint(class_rows):
        blended_cov = (1 - pooling) * np.cov(
            class_rows.T, bias=True
        ) + pooling * pooled_cov
        covariance = (1 - shrinkage) * blended_cov + np.diag(
            shrinkage * np.diag(pooled_cov) + 1e-6
        )
        distances = np.array(
            [
                offset @ np.linalg.solve(covariance, offset)
                for offset in points - class_rows.mean(axis=0)
            ]
        )
        return (
            np.log(len(class_rows) + 1)
            - (distances + np.linalg.slogdet(covariance)[1]) / 2
        )

    log_negative, log_positive = map(log_joint, rows_by_class)
    return np.exp(log_positive - np.logaddexp(log_negative, log_positive))


def url_ngrams(host, path):
    """Return the weight of each (field, n-gram) of a URL, without feature hashing."""
    weights = Counter()
    for (field, text), length in product(
        enumerate((f"^{host}$", f"^{path}$")), (3, 4, 5)
    ):
        for ngram in (ngrams := sliding_windows(text, length)):
            weights[field, ngram] += len(ngrams) ** -0.5
    return weights


def logistic_regression(features, targets, penalty, sample_weights=1.0, prior=0.0):
    """Fit with Newton's method on a dense matrix and return the weights followed by the bias."""
    design = np.column_stack([features, np.ones(len(features))])
    prior_mean = np.append(prior + 0 * features[0], 0)
    coef = 0 * prior_mean
    for _ in range(40):
        probs = 1 / (1 + np.exp(-design @ coef))
        hessian = design.T * sample_weights * probs * (
            1 - probs
        ) @ design + penalty * np.eye(len(coef))
        coef -= np.linalg.solve(
            hessian,
            design.T @ (sample_weights * (probs - targets))
            + penalty * (coef - prior_mean),
        )
    return coef


def periodic_runs(words, min_words=6, min_repeats=4):
    """Return (start, length, period) runs sorted by start and period, found by comparing the words at every lag."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        bounds = np.flatnonzero(
            np.diff(np.r_[False, codes[period:] == codes[:-period], False])
        ).reshape(-1, 2)
        for start, end in bounds[
            np.diff(bounds)[:, 0] + period >= max(min_words, min_repeats * period)
        ].tolist():
            periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_repeated_words(words, runs):
    dropped = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return [word for position, word in enumerate(words) if position not in dropped]


def periodic_run_report(doc_id, words):
    runs = periodic_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    texts = "".join("%d,%d,%d\n" % run for run in runs), " ".join(
        remove_repeated_words(words, runs)
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


def remove_common_lines(documents, min_chars, min_documents):
    """Deduplicate common lines and return (doc_id, text, n_lines, dropped_lines) for each document."""

    def normalize(line):
        return line.strip(" \t\n\v\f\r").translate(_LOWER)

    split_docs = [
        (-(2**63) if doc_id is None else doc_id, (text or "").split("\n"))
        for doc_id, text in documents
    ]
    ranks_by_line, results = defaultdict(list), []
    for rank, lines in split_docs:
        for line_key in {
            normalize(line) for line in lines if len(normalize(line)) >= min_chars
        }:
            ranks_by_line[line_key].append(rank)
    for (doc_id, text), (rank, lines) in zip(documents, split_docs, strict=True):
        line_ranks = (ranks_by_line[normalize(line)] for line in lines)
        dropped = {
            n: len(ranks)
            for n, ranks in enumerate(line_ranks)
            if len(ranks) >= min_documents and max(ranks) != rank
        }
        cleaned_text = "\n".join(
            line for n, line in enumerate(lines) if n not in dropped
        )
        results.append(
            (doc_id, text and cleaned_text, len(lines), list(dropped.items()))
        )
    return results
