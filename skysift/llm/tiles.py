"""Similarity join within a tile: either one bounded set of texts or a pair of such sets."""

from functools import cache

import numpy as np
import pyarrow as pa

from skysift.llm.arrays import Ragged, concat_ranges
from skysift.llm.shingles import CHECKED_PREFIXES, Similarity

LINK_COLUMNS = ("left_id", "right_id", "n_shared", "n_union")


class Tile:
    """Prefix profiles, each with a join ``side`` and a ``label`` for its known connected component.

    Side 1 is compared with side -1, and side 0 is compared with itself (a self-join).
    """

    def __init__(self, rows: pa.Table, similarity: Similarity) -> None:
        self.similarity = similarity
        self.ids, self.sizes, self.sides, self.labels = (
            rows[name].to_numpy() for name in ("doc_id", "n_shingles", "side", "label")
        )
        self.checked = [Ragged.of(rows[name]) for name in CHECKED_PREFIXES]
        self.shingles = cache(
            lambda row: similarity.shingles(rows["text"][row].as_py().encode())
        )

        self.prefixes = Ragged.of(rows["rare_prefix"])
        row_ids = self.prefixes.owners()
        # Upper bound on the overlap with another text if this is their first shared shingle.
        bounds = (self.sizes - rows["n_unique"].to_numpy())[
            row_ids
        ] - self.prefixes.positions()
        self.reach = Ragged(bounds, self.prefixes.offsets)
        sort_order = np.argsort(self.prefixes.values)
        self.postings = (
            self.prefixes.values[sort_order],
            row_ids[sort_order],
            bounds[sort_order],
        )

    def all_links(self) -> pa.Table:
        """Return one link for each pair of texts that meets the similarity threshold."""
        links = []
        for row in range(len(self.ids)):
            others = self._candidates(row)
            links += filter(
                None, (self._link(row, other) for other in others[others > row])
            )
        return _link_table(links)

    def spanning_links(self) -> pa.Table:
        """Return a spanning forest: only the links needed to merge the labelled components.

        Texts in the initially largest component are skipped, because any link out of that
        component is found from its other endpoint.
        """
        components = np.unique(self.labels, return_inverse=True)[1]
        largest_component_row = np.argmax(np.bincount(components)[components])
        exhausted = np.zeros(len(components), bool)
        links = []
        for row in range(len(components)):
            if components[row] == components[largest_component_row]:
                continue
            others = self._candidates(row)
            for other in others[
                ~exhausted[others] & (components[others] != components[row])
            ]:
                if components[other] != components[row] and (
                    link := self._link(row, other)
                ):
                    links.append(link)
                    components[components == components[row]] = components[other]
                    if components[row] == components[largest_component_row]:
                        break
            else:
                exhausted[row] = True
        return _link_table(links)

    def _candidates(self, row: int) -> np.ndarray:
        """Return the rows that share a rare prefix shingle and pass the positional filter."""
        tokens, row_ids, bounds = self.postings
        first = np.searchsorted(tokens, self.prefixes[row])
        counts = np.searchsorted(tokens, self.prefixes[row], "right") - first
        hits = concat_ranges(first, counts)
        others = row_ids[hits]
        max_overlap = np.minimum(bounds[hits], np.repeat(self.reach[row], counts))
        is_feasible = self.similarity.is_reached(
            max_overlap, self.sizes[row], self.sizes[others]
        )
        is_opposite_side = self.sides[others] == -self.sides[row]
        return np.flatnonzero(np.bincount(others[is_feasible & is_opposite_side]))

    def _link(self, row: int, other: int) -> tuple[int, int, int, int] | None:
        """Return a link if the pair passes the other prefix filters and the exact Jaccard check."""
        for prefixes in self.checked:
            if set(prefixes[row].tolist()).isdisjoint(prefixes[other].tolist()):
                return None
        left = self.shingles(int(row))
        right = self.shingles(int(other))
        n_shared = len(left & right)
        if not self.similarity.is_reached(n_shared, len(left), len(right)):
            return None
        return (
            *sorted(self.ids[[row, other]]),
            n_shared,
            len(left) + len(right) - n_shared,
        )


def _link_table(links: list[tuple[int, int, int, int]]) -> pa.Table:
    columns = np.array(links, np.int64).reshape(-1, len(LINK_COLUMNS)).T
    return pa.table(list(columns), names=LINK_COLUMNS)
