"""Named jobs: functions of (spark, folder holding the tables) returning a DataFrame."""

from __future__ import annotations

import inspect

from orderpulse.plans import dashboard, feed_jobs, layout_jobs, model_jobs

_MODULES = [dashboard, feed_jobs, layout_jobs, model_jobs]


def jobs() -> dict:
    """Every public job of the plan modules, by name."""
    found = {}
    for mod in _MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            extra_have_defaults = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "base_dir"] and extra_have_defaults:
                found[name] = fn
    return found
