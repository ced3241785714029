"""A table that fills itself."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """The answers of a function of strings. When it holds ``most``, those not asked for since go."""

    def __init__(self, answer: Callable[[str], bytes], most: int):
        super().__init__()
        self.answer, self.most = answer, most
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key)
        found = self[key] = self.answer(key) if found is None else found
        return found

    def joined(self, keys: list[str]) -> bytes:
        """The answers to ``keys``, one after another."""
        if len(self) > self.most:
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, keys))
