"""Refresh jobs: silver and gold writes, metrics, catalog, reruns and failure handling."""

from __future__ import annotations

import pytest

from marketlake.plans import gold, silver
from marketlake.plans.quality import MissingColumnsError
from marketlake.sources.raw import RAW_TABLES, read_raw


def _raw(spark, root):
    return {t: read_raw(spark, root, t) for t in RAW_TABLES}


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_second_run_leaves_one_copy(spark, sf0001):
    from marketlake.runtime import table_folder

    for layer, job in (("silver", silver.dim_sellers), ("gold", gold.payment_behavior)):
        first = sorted(job(spark, sf0001).collect(), key=str)
        files = job(spark, sf0001).inputFiles()
        again = job(spark, sf0001)
        assert sorted(again.collect(), key=str) == first and not set(again.inputFiles()) & set(files)
        assert all(table_folder(spark, layer, sf0001, job.__name__) in file for file in again.inputFiles())
