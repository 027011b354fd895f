"""Find a library job by its query name (the function's own name)."""

from functools import partial

from songcast.plans import build, modeling, reports

MODULES = [build, reports, modeling]

# Arguments that a job asks for beside the session and the tables.
ARGUMENTS = {"correlated_feature_selection": {"threshold": 0.5}}


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return partial(fn, **ARGUMENTS[name]) if name in ARGUMENTS else fn
    raise KeyError(name)
