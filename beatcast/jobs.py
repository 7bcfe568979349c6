"""Catalogue of runnable jobs by name, for the command line."""

from __future__ import annotations

from beatcast.plans import export_jobs, forecast_jobs, history_jobs, ingest_jobs, model_jobs, refresh, report_jobs, upsert_jobs
from beatcast.streaming import jobs as streaming_jobs

_MODULES = (ingest_jobs, report_jobs, model_jobs, forecast_jobs, history_jobs, export_jobs, upsert_jobs, streaming_jobs)


def available() -> dict:
    """Every public job function ``(spark, data_dir) -> DataFrame`` by name."""
    out = {"earnings_feature_refresh": refresh.earnings_feature_refresh}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "data_dir") and code.co_argcount - len(fn.__defaults__ or ()) == 2:
                    out[name] = fn
    return dict(sorted(out.items()))
