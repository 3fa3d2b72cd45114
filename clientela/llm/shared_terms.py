"""Find term sets shared by multiple queries, so that each set's scores are summed only once."""

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import chain
from typing import NamedTuple


class SharingPlan(NamedTuple):
    """A directed acyclic graph of sums, with terms as its leaves.

    Node IDs continue after the term IDs. Each entry of ``shared`` and ``queries`` lists the earlier nodes that it
    sums. A query reaches each of its terms by exactly one path.
    """

    shared: list[list[int]]
    queries: list[list[int]]


def build_sharing_plan(queries: Iterable[Iterable[int]], num_terms: int) -> SharingPlan:
    """Greedily mine the closed term sets that save the most additions. Term IDs are in ``range(num_terms)``.

    Each step pairs the most frequent operand with the operand that co-occurs with it most often. The intersection of
    all queries containing both becomes a new node, which replaces those operands in the queries and may itself become
    part of a larger set.
    """
    query_operands = [set(query) for query in queries]
    inverted_index = defaultdict(set)
    shared = []
    for query_id, operands in enumerate(query_operands):
        for term in operands:
            inverted_index[term].add(query_id)
    heap = sorted((-len(query_ids), term) for term, query_ids in inverted_index.items())
    while heap and heap[0][0] <= -2:
        neg_count, operand = heapq.heappop(heap)
        if -neg_count == len(inverted_index[operand]):
            cooccurrences = Counter(
                chain.from_iterable(
                    query_operands[query_id] for query_id in inverted_index[operand]
                )
            )
            cooccurrences[operand] = 0
            ((other_operand, support),) = cooccurrences.most_common(1)
            if support < 2:
                continue
            node = num_terms + len(shared)
            query_ids = inverted_index[node] = (
                inverted_index[operand] & inverted_index[other_operand]
            )
            children = set.intersection(
                *(query_operands[query_id] for query_id in query_ids)
            )
            shared.append(sorted(children))
            for child in children:
                inverted_index[child] -= query_ids
            for query_id in query_ids:
                query_operands[query_id] -= children
                query_operands[query_id].add(node)
            heapq.heappush(heap, (-len(query_ids), node))
        heapq.heappush(heap, (-len(inverted_index[operand]), operand))
    return SharingPlan(shared, [sorted(operands) for operands in query_operands])
