"""Brute-force reference implementations and helpers shared across tests."""

import hashlib
import math
import re
import string
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_ASCII))


def shingle_set(text, n):
    tokens = words(text)
    return {tuple(tokens[i : i + n]) for i in range(max(1, len(tokens) - n + 1))} - {()}


def find_similar_pairs(docs, n, threshold):
    """Return the ID pairs of (id, text) rows whose Jaccard similarity meets the threshold."""
    shingle_sets = [
        (doc_id, shingle_set(text, n)) for doc_id, text in docs if doc_id is not None
    ]
    exact_threshold = Fraction(str(threshold))
    return [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets, 2)
        if a and min(len(a), len(b)) + 1 >= threshold * max(len(a), len(b))
        if len(a & b) >= exact_threshold * len(a | b)
    ]


def components(ids, edges):
    """Map each ID to the minimum ID in its connected component."""
    neighbors = defaultdict(set)
    component_ids = {None: None}
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    for root in sorted(set(ids) - {None}):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return component_ids


def is_valid_vector(vector):
    return (
        bool(vector)
        and all(x is not None and math.isfinite(x) for x in vector)
        and any(vector)
    )


def cosine_similarity(a, b):
    return math.sumprod(a, b) / math.sqrt(math.sumprod(a, a) * math.sumprod(b, b))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
