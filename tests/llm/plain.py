"""Brute-force, single-machine reference implementations of the operators, for small inputs."""

import math
import re
import struct
from collections import Counter
from itertools import combinations
from operator import mul

from tokenizers import Tokenizer


def load_reference_encoder(path, eos_id):
    """Return a function that encodes a text to token IDs and appends the EOS ID."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


def unpack_ids(data):
    return list(struct.unpack(f"<{len(data) // 4}I", data))


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def find_repeated_spans(texts, window_size):
    """Return each text's maximal spans covered by previously seen windows.

    `texts` must be byte strings in corpus order.
    """
    seen, result = set(), []
    for text in texts:
        spans = []
        for start in range(len(text) - window_size + 1):
            if (window := text[start : start + window_size]) in seen:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + window_size))
            seen.add(window)
        result.append(spans)
    return result


def remove_spans(text, spans):
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def shingle_set(text, width=5):
    words = (text or "").encode().lower().split()
    count = max(len(words) - width + 1, bool(words))
    return {tuple(words[start : start + width]) for start in range(count)}


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def find_near_duplicate_roots(rows, threshold_percent):
    shingle_sets = [
        (doc_id, shingle_set(text)) for doc_id, text in rows if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if (overlap := len(x & y))
        and 100 * overlap >= threshold_percent * (len(x) + len(y) - overlap)
    ]
    return find_connected_components(dict(shingle_sets), edges)


def find_secret_spans(text):
    assignment = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    rules = [
        ("assign", re.compile(assignment + "([A-Za-z0-9+/_.=-]+)", re.I | re.A), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_top_k_vectors(queries, vectors, k):
    """Return (query ID, rank, vector ID, score) for each query's top k vectors by dot product."""
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, v)), vector_id)
            for vector_id, v in vectors
            if vector_id != query_id
        ]
        results += [
            (query_id, rank, vector_id, -s)
            for rank, (s, vector_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def rank_documents_bm25(queries, rows, k):
    """Return (item ID, rank, document ID, score) for each query's top k matches by integer BM25."""

    def tokenize(text):
        return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())

    docs = [
        (doc_id, Counter(tokenize(text)))
        for doc_id, text in rows
        if doc_id is not None and tokenize(text)
    ]
    doc_freqs = Counter(term for _, counts in docs for term in counts)
    total_terms = sum(counts.total() for _, counts in docs)
    results = []

    def score(query_terms, counts):
        length_norm = 75 + 25 * counts.total() * len(docs) // total_terms
        return sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + 12 * length_norm))
            for term in query_terms
            if term in counts
        )

    for item_id, query_terms in (
        (item_id, tokenize(text)) for item_id, text in queries
    ):
        top_k = sorted(
            (-score(query_terms, counts), doc_id) for doc_id, counts in docs
        )[:k]
        results += [
            (item_id, rank, doc_id, -s)
            for rank, (s, doc_id) in enumerate(top_k, 1)
            if s
        ]
    return results


def split_paragraphs(text):
    """Return the distinct lines, splitting those over 2,048 bytes by content-defined chunking."""
    paragraphs = set()
    for line in map(bytes.strip, (text or "").encode().split(b"\n")):
        start = last_candidate = 0
        for offset in range(len(line) - 7 if len(line) > 2048 else 0):
            if (
                int.from_bytes(line[offset : offset + 8], "little")
                * 0x9E3779B97F4A7C15
                % 2**64
                < 2**55
            ):
                if offset - last_candidate >= 64:
                    paragraphs.add(line[start:offset])
                    start = offset
                last_candidate = offset
        paragraphs.add(line[start:])
    return paragraphs - {b""}
