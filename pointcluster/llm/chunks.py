"""A table of distinct text chunks, each tokenized once.

Where a tokenizer can't join anything across a boundary, a text's ids are the
ids of its chunks put side by side, and most chunks of a corpus repeat.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from pointcluster.llm.words import run_hashes

#: The table starts anew once it holds more chunks or ids than this.
MOST_CHUNKS, MOST_IDS = 700_000, 8_000_000


class ChunkTable:
    """Ids of chunks, known by a 64-bit hash of their bytes.

    ``encode`` gets a list of new chunks and, for each, whether it begins a
    text; it returns all their ids in a row and how many each has.
    """

    def __init__(self, encode: Callable[[list[str], np.ndarray], tuple[np.ndarray, np.ndarray]]) -> None:
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        # Known hashes in order, and each one's place in ``starts``.
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def join(self, data: np.ndarray, offsets: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and where each text's ids begin.

        Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``; chunks begin there and at ``inner``.
        """
        if len(self.hashes) > MOST_CHUNKS or len(self.ids) > MOST_IDS:
            self._clear()
        head, begin = np.zeros(len(data) + 1, dtype=bool), np.zeros(len(data) + 1, dtype=bool)
        head[offsets[:-1]] = True
        head[-1] = False
        begin[inner] = True
        begins = np.flatnonzero(begin | head)
        ends = np.append(begins[1:], len(data))[: len(begins)]
        leads = head[begins]
        hashes = run_hashes(data, begins, ends) ^ leads.astype(np.uint64)
        distinct, where, at = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.hashes, distinct)
        known = np.append(self.hashes, np.uint64(0))[place] == distinct if len(self.hashes) else np.zeros(len(distinct), bool)
        known &= place < len(self.hashes)
        new = where[~known]
        if len(new):
            raw = data.tobytes()
            chunks = [raw[a:b].decode("utf-8", "surrogatepass") for a, b in zip(begins[new].tolist(), ends[new].tolist())]
            ids, sizes = self.encode(chunks, leads[new])
            self.places = np.insert(self.places, place[~known], np.arange(len(new)) + len(self.starts) - 1)
            self.hashes = np.insert(self.hashes, place[~known], distinct[~known])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        number = self.places[np.searchsorted(self.hashes, distinct)][at]
        sizes = self.starts[number + 1] - self.starts[number]
        last = np.concatenate([[0], np.cumsum(sizes)])
        spread = np.repeat(self.starts[number] - last[:-1], sizes)
        spread += np.arange(len(spread))
        return self.ids[spread], last[np.searchsorted(begins, offsets)]
