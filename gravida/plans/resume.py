"""Build an output only if it is missing or its inputs have changed."""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import AbstractContextManager

from gravida import __version__
from gravida.sources.store import StoredTable, Version

log = logging.getLogger(__name__)

BUILT_FROM = "built_from"


def build_if_stale(
    table: StoredTable,
    build_key: str,
    build: Callable[[Version], None],
    draft: AbstractContextManager[Version] | None = None,
) -> Version:
    """Return the current version if it matches ``build_key``, or write a new one with ``build``.

    ``build_key`` is any string that changes whenever the result would. It is committed together
    with the data, so there is no separate checkpoint that could get out of sync. The new version
    starts empty unless ``draft`` supplies it.
    """
    versioned_key = f"{build_key}, gravida {__version__}"
    current_version = table.current()
    if current_version.facts.get(BUILT_FROM) == versioned_key:
        log.info("%s is up to date", table.path)
        return current_version
    with draft or table.new_version() as version:
        build(version)
        version.facts[BUILT_FROM] = versioned_key
    return version
