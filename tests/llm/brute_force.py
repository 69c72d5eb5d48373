"""Brute-force reference implementations of the operators. Only constants are shared with the library code."""

import base64
import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from estateflow.llm.fingerprints import GEAR, Chunking


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@cache
def byte_encoding(name="byte_bpe_50k.tiktoken"):
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def tokenize_documents(texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


def best_fit_decreasing(lengths, capacity):
    """Pack the lengths with best-fit decreasing and return the total length in each bin, sorted."""
    bins = []
    for length in sorted(lengths, reverse=True):
        candidates = [i for i, used in enumerate(bins) if used + length <= capacity]
        if candidates:
            bins[max(candidates, key=bins.__getitem__)] += length
        else:
            bins.append(length)
    return sorted(bins)


def _extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def _passes_luhn(value):
    digits = _extract_digits(value)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def find_pii_spans(text):
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (r"[0-9]([ -]?[0-9])+", _passes_luhn),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(_extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_secret_spans(text):
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def hash_spans(spans):
    return sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans))


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def duplicate_classes(texts, threshold_pct):
    """Cluster ``{id: text}`` by Jaccard similarity and return ``{id: (shingle count, smallest id in cluster)}``."""
    shingle_sets = {key: shingles(text) for key, text in texts.items()}
    postings = defaultdict(list)
    parents = {}

    def find_root(key):
        while key in parents:
            key = parents[key]
        return key

    for key, doc_shingles in shingle_sets.items():
        for other, overlap in Counter(
            other for shingle in doc_shingles for other in postings[shingle]
        ).items():
            if 100 * overlap >= threshold_pct * (
                len(doc_shingles) + len(shingle_sets[other]) - overlap
            ) and find_root(key) != find_root(other):
                min_root, max_root = sorted((find_root(key), find_root(other)))
                parents[max_root] = min_root
        for shingle in doc_shingles:
            postings[shingle].append(key)
    return {
        key: (len(doc_shingles), find_root(key))
        for key, doc_shingles in shingle_sets.items()
    }


def nearest(ids, vectors, query_id, k=10):
    """Return the ``k`` nearest neighbors of ``query_id`` as ``(distance, id)``, excluding the query itself."""
    vectors = np.asarray(vectors, np.float64)
    distances = np.sqrt(
        np.square(vectors - vectors[list(ids).index(query_id)]).sum(axis=1)
    )
    return sorted(
        (distance, key)
        for distance, key in zip(distances.tolist(), ids)
        if key != query_id
    )[:k]


def terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def rank_documents(documents, queries, k=50):
    """Return each query's top ``k`` BM25 hits as ``(item_id, rank, doc_id, score)``, given ``(id, text)`` pairs."""
    term_counts = [
        (doc_id, Counter(terms(text))) for doc_id, text in documents if terms(text)
    ]
    num_docs = len(term_counts)
    total_terms = sum(counts.total() for _, counts in term_counts)
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)
    length_norms = [
        50 + 50 * counts.total() * num_docs // total_terms for _, counts in term_counts
    ]

    def score_term(term, term_freq, norm):
        idf = math.floor(
            1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
        )
        return idf * (10**9 * term_freq // (1000 * term_freq + 20 * norm))

    ranked = []
    for item_id, query_terms in (
        (item_id, set(terms(text))) for item_id, text in queries
    ):
        scored = sorted(
            (
                -sum(
                    score_term(term, counts[term], norm)
                    for term in query_terms & counts.keys()
                ),
                doc_id,
            )
            for (doc_id, counts), norm in zip(term_counts, length_norms)
        )
        ranked += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(scored[:k], 1)
            if neg_score
        ]
    return sorted(ranked)


def group_exact_duplicates(documents):
    """Return ``(doc_id, keep_id, group_size, kept, digest)`` for each ``(id, text)`` pair."""
    groups = defaultdict(list)
    for key, text in documents:
        groups[hashlib.sha256((text or "").encode().lower()).hexdigest()].append(key)
    return sorted(
        (key, max(ids), len(ids), key == max(ids), digest)
        for digest, ids in groups.items()
        for key in ids
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_periodic_runs(words, min_length=6, min_repeats=4):
    """Return ``(start, length, period)`` for every periodic run by trying each period at each position."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_long_enough = lengths >= max(min_length, min_repeats * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words, runs):
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_positions)


def summarize_periodic_runs(words):
    """Return the run count, longest run (exponent in thousandths) and digests of all runs and the collapsed text."""
    runs = find_periodic_runs(words)
    longest = max(runs, key=lambda run: run[1], default=None)
    longest_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    return (
        len(runs),
        *longest_stats,
        sha256("".join("%d,%d,%d\n" % run for run in runs)),
        sha256(collapsed(words, runs)),
    )


def chunk_by_content(data, chunking):
    gear, start, rolling_hash = GEAR.tolist(), 0, 0
    for i, byte in enumerate(data):
        rolling_hash = (2 * rolling_hash + gear[byte]) % 65536
        length = i + 1 - start
        threshold = (
            65536 // (2 * chunking.normal)
            if length <= chunking.normal
            else 65536 * 2 // chunking.normal
        )
        if (
            (length >= chunking.least and rolling_hash < threshold)
            or length == chunking.most
            or i + 1 == len(data)
        ):
            yield data[start : i + 1]
            start, rolling_hash = i + 1, 0


def compute_containment(query, reference):
    query_chunks, ref_chunks = (
        set(chunk_by_content(text.encode(), Chunking())) for text in (query, reference)
    )
    return (
        sum(map(len, query_chunks & ref_chunks)) / sum(map(len, query_chunks))
        if query_chunks
        else float(not ref_chunks)
    )


def count_char_ngrams(text, bits):
    """Count, by hash bucket, the character 1- to 4-grams ending at each position of each NUL-terminated word."""
    bucket_counts = Counter()
    for word in regex.findall(r"[\p{L}\p{M}]+", text.lower()):
        for end, length in product(range(1, len(word) + 2), (1, 2, 3, 4)):
            ngram, hash_value = f"{word}\0"[:end][-length:], 0
            for order, char in enumerate(ngram, length - len(ngram) + 1):
                hash_value = (
                    ((hash_value ^ hash_value >> 15) + ord(char) + (order << 24))
                    * 0x9E3779B1
                    % 2**32
                )
            bucket_counts[hash_value >> 32 - bits] += 1
    return bucket_counts


def predict_naive_bayes(examples, texts, bits):
    """Train on ``(language, text)`` pairs, then yield each text's predicted language and its posterior probability."""
    doc_counts = Counter(lang for lang, _ in examples)
    ngram_counts = defaultdict(Counter)
    for lang, text in examples:
        ngram_counts[lang] += count_char_ngrams(text, bits)
    totals = {
        lang: bucket_counts.total() for lang, bucket_counts in ngram_counts.items()
    }

    def compute_log_joint(lang, ngrams):
        probs = {
            bucket: 0.9 * ngram_counts[lang][bucket] / totals[lang] + 0.1 / 2**bits
            for bucket in ngrams
        }
        return (
            math.log(doc_counts[lang])
            + sum(count * math.log(probs[bucket]) for bucket, count in ngrams.items())
            / 4
        )

    for ngrams in (count_char_ngrams(text, bits) for text in texts):
        log_joints = {
            lang: compute_log_joint(lang, ngrams) for lang in sorted(doc_counts)
        }
        log_unknown = (
            math.log(min(doc_counts.values())) - ngrams.total() * math.log(2**bits) / 4
        )
        best_lang = max(log_joints, key=log_joints.get)
        yield best_lang, math.exp(
            log_joints[best_lang]
            - np.logaddexp.reduce([*log_joints.values(), log_unknown])
        )
