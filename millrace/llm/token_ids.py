"""Token ids of whole texts by a public tokenizer, one word at a time.

The tokenizer drops white space and never joins what stands on both sides of
it, so a text's ids are the ids of its words in turn. Nor does it join a letter
with a punctuation mark after it, so "word," counts as two words. Most words
recur, so each Python worker keeps the ids of the words it has met, from one task
to the next.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from millrace.llm.texts import split_words

# Words remembered by a worker before it starts afresh.
REMEMBERED = 600_000


def read_tokenizer(path: str) -> str:
    """Definition of a ``tokenizers`` file; tasks get it with their code."""
    return Path(path).read_text(encoding="utf-8")


# How the vocabulary marks the last id of a word.
WORD_END = "</w>"

# Where a word is cut: between a Latin letter and a mark. An apostrophe may open an
# ending, and special tokens are written with angle brackets and bars, so none of these.
LETTER_AND_MARK = r'([A-Za-zÀ-ÖØ-öø-ÿ])([!"#$%&()*+,\-./:;=?@])'


class Ids(NamedTuple):
    """Ids of several texts: text ``i`` has ``ids[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    ids: np.ndarray


def gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places ``start, start + 1, ...`` of several ranges, one after another."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


class WordTokenizer:
    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        names = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(names.values(), default=0) + 1, bool)
        self.closing[[i for name, i in names.items() if name.endswith(WORD_END)]] = True
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _remember(self, words: list[str]) -> None:
        """Add the ids of new words. Words of letters only give one closing id each,
        so many can share a call; others, and any call that does not, go one by one."""
        plain = [w for w in words if w.isalpha() and w.lower().isalpha()]
        groups = [plain[i : i + 200] for i in range(0, len(plain), 200)]
        joined = self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)
        order: list[str] = []
        sizes, ids = [], [self.ids]
        for group, encoded in zip(groups, joined):
            found = np.array(encoded.ids, np.uint32)
            ends = np.flatnonzero(self.closing[found]) + 1
            if len(ends) == len(group) and ends[-1] == len(found):
                order += group
                sizes.append(np.diff(ends, prepend=0))
                ids.append(found)
        done = set(order)
        rest = [w for w in words if w not in done]
        single = [e.ids for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
        sizes.append(np.fromiter(map(len, single), np.int64, len(single)))
        ids.append(np.fromiter(chain.from_iterable(single), np.uint32))
        self.places.update(zip(order + rest, range(len(self.places), len(self.places) + len(words))))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(np.concatenate(sizes))))
        self.ids = np.concatenate(ids)

    def encode(self, texts: pa.Array, end_id: int) -> Ids:
        """Ids of every text, followed by ``end_id``."""
        words = split_words(pc.replace_substring_regex(texts, LETTER_AND_MARK, r"\1 \2"))
        names = words.distinct.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in names if w not in self.places]
        if len(self.places) + len(new) > REMEMBERED:
            self._forget()
            new = names
        if new:
            self._remember(new)
        places = np.fromiter(map(self.places.__getitem__, names), np.int64, len(names))
        starts, sizes = self.starts[places][words.codes], np.diff(self.starts)[places][words.codes]
        ids = self.ids[gather(starts, sizes)]
        ends = np.concatenate(([0], np.cumsum(sizes)))[words.starts]
        return Ids(ends + np.arange(len(ends)), np.insert(ids, ends[1:], end_id).astype("<u4"))


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker, shared by the tasks that it runs in turn."""
    return WordTokenizer(definition)
