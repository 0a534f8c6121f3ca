"""Look up a runnable job of ``(spark, tables_dir)`` by its name across the plan modules."""

from __future__ import annotations

from comarca.plans import briefs, history, indicators, quality, reports

_MODULES = (indicators, briefs, quality, reports, history)


class _Jobs(dict):
    def __missing__(self, name):
        for module in _MODULES:
            fn = getattr(module, name, None)
            if callable(fn):
                return fn
        raise KeyError(name)


QUERY_FUNCTIONS = _Jobs()
