"""M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search on integer vectors.

Vectors are augmented with an extra coordinate that equalizes their norms and is 0 for queries, so
the nearest neighbours by Euclidean distance have the highest inner product. Scores are exact
integers; distances are only used to prune pages and entries, with a tolerance for rounding error.
"""

from io import BytesIO

import numpy as np

from gleanery.llm.arrays import NO_SCORE, TopKAccumulator, splitmix64

# Scores that overflow a long are clamped to plus or minus this value.
OVERFLOW = 2**63 - 1

_ENTRY_DTYPE = np.dtype(
    [("vector", "i8"), ("child", "i8"), ("radius", "f8"), ("to_parent", "f8")]
)


class MTree:
    """A tree of pages whose entries store a vector and its distance to the page's routing vector.

    Routing entries also store a child page and the covering radius of their subtree.
    """

    def __init__(self, vectors: np.ndarray, page_size: int = 64, **pages: np.ndarray):
        self._vectors = vectors
        self._page_size = page_size
        sq_norms = _squared_norms(vectors)
        self._square = sq_norms.max()
        self._points = np.column_stack([vectors, np.sqrt(self._square - sq_norms)])
        self._pages = pages or self._bulk_load()
        self.distances_computed = 0

    def to_bytes(self) -> bytes:
        min_dtype = np.min_scalar_type(-int(np.abs(self._vectors).max(initial=0)) - 1)
        np.savez(
            buffer := BytesIO(), vectors=self._vectors.astype(min_dtype), **self._pages
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "MTree":
        return cls(**np.load(BytesIO(data)))

    def search(
        self,
        queries: np.ndarray,
        k: int,
        excluded_ranges: np.ndarray,
        min_scores: np.ndarray | int = NO_SCORE,
    ) -> TopKAccumulator:
        """Return each query's top ``k`` vector indices; those below ``min_scores`` may be omitted.

        Ties are broken by ascending index, and indices in a query's half-open ``excluded_ranges``
        entry are never returned. Queries advance in lockstep, each visiting the page with the
        smallest lower bound in its own priority queue.
        """
        sq_norms = _squared_norms(queries) + self._square
        top_k = TopKAccumulator(len(queries), k)
        exact_dtype = _narrowest_exact_type(sq_norms.max())
        vectors = self._vectors.astype(exact_dtype)
        queries = queries.astype(exact_dtype)
        queue = np.full((len(queries), len(self._pages["child"])), np.inf)
        router_dist = np.zeros(queue.shape)
        queue[:, 0] = 0
        while True:
            threshold = np.maximum(top_k.scores[:, -1], min_scores)
            page = queue.argmin(axis=1)
            max_dist = _euclidean_distance(
                sq_norms, np.where(threshold > -OVERFLOW, threshold, -sq_norms)
            )
            max_dist += 1e-6 * np.sqrt(sq_norms)
            active = np.flatnonzero(queue[np.arange(len(page)), page] <= max_dist)
            if not len(active):
                return top_k
            page = page[active]
            queue[active, page] = np.inf
            # Prune entries with the triangle inequality, using only already computed distances.
            min_dist = np.abs(
                self._pages["to_parent"][page] - router_dist[active, page, None]
            )
            row, slot = np.nonzero(
                min_dist - self._pages["radius"][page] <= max_dist[active, None]
            )
            query = active[row]
            entry = page[row] * min_dist.shape[1] + slot
            vector = self._pages["vector"].take(entry)
            child = self._pages["child"].take(entry)
            products = np.einsum(
                "ij,ij->i", queries.take(query, 0), vectors.take(vector, 0)
            )
            self.distances_computed += len(products)

            routing = np.flatnonzero(child >= 0)
            distance = _euclidean_distance(sq_norms[query[routing]], products[routing])
            child_page = child[routing]
            router_dist[query[routing], child_page] = distance
            queue[query[routing], child_page] = distance - self._pages["radius"].take(
                entry[routing]
            )

            clamped = (
                products.clip(-OVERFLOW, OVERFLOW)
                if exact_dtype is object
                else products
            )
            score = clamped.astype(np.int64)
            hits = np.flatnonzero((child < 0) & (score >= threshold[query]))
            low, high = excluded_ranges[query[hits]].T
            hits = hits[(vector[hits] < low) | (vector[hits] >= high)]
            top_k.offer(query[hits], vector[hits], score[hits])

    def _bulk_load(self) -> dict[str, np.ndarray]:
        pages = []
        queue = [(np.arange(len(self._points)), None)]
        while len(pages) < len(queue):
            members, parent = queue[len(pages)]
            if len(members) <= self._page_size:
                entries = [(member, -1, 0, 0) for member in members]
            else:
                entries = []
                for router, cluster in self._divide(members):
                    entries.append(
                        (router, len(queue), self._between(router, cluster).max(), 0)
                    )
                    queue.append((cluster, router))
            page = np.array(entries, _ENTRY_DTYPE)
            if parent is not None:
                page["to_parent"] = self._between(parent, page["vector"])
            padding = np.array(
                [(-1, -1, 0, np.inf)] * (self._page_size - len(page)), _ENTRY_DTYPE
            )
            pages.append(np.concatenate([page, padding]))
        return {
            name: np.array([page[name] for page in pages])
            for name in _ENTRY_DTYPE.names
        }

    def _divide(self, members: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Sample routing vectors and assign each member to the nearest one."""
        num_routers = min(
            self._page_size, 3 * len(members) // (2 * self._page_size) + 1
        )
        routers = members[np.argsort(splitmix64(members + len(members)))[:num_routers]]
        nearest = (self._points[members] @ self._points[routers].T).argmax(axis=1)
        if np.bincount(nearest).max() > 0.9 * len(members):
            by_distance = members[np.argsort(self._between(routers[0], members))]
            return [
                (part[0], part) for part in np.array_split(by_distance, num_routers)
            ]
        return [(routers[n], members[nearest == n]) for n in np.unique(nearest)]

    def _between(self, source: int, targets: np.ndarray) -> np.ndarray:
        return np.linalg.norm(self._points[targets] - self._points[source], axis=1)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


def _euclidean_distance(sq_norms: np.ndarray, score: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(sq_norms - 2 * score.astype(float), 0))


def _narrowest_exact_type(bound: float) -> type:
    limits = ((2**24, np.float32), (2**53, np.float64), (2**63, np.int64))
    return next((dtype for limit, dtype in limits if bound < limit), object)
