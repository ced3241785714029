"""Readers that validate raw tables.

Each reader returns a :class:`Checked` pair: the rows that pass validation, typed
and projected, and a quarantine holding the rejected rows with a reason.
"""

from tessera.sources.checked import Checked

__all__ = ["Checked"]
