"""Fault injection helpers that simulate a crash or cancellation partway through a job."""

from __future__ import annotations

import itertools
import uuid
from contextlib import contextmanager
from unittest.mock import patch

from seriesmill.sources.store import Store


class InjectedFailure(Exception):
    """A simulated failure raised by a test."""


@contextmanager
def cancel_at_call(spark, owner, name: str, call: int = 1):
    """Cancel the block's Spark jobs from a function's n-th call onwards, simulating cancellation by an operator."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)
    job_group = uuid.uuid4().hex
    sc = spark.sparkContext
    original_log_failure = Store._log_failure

    def cancel_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            sc._jsc.sc().cancelJobGroupAndFutureJobs(job_group)
        return original(*args, **kwargs)

    def log_failure_outside_job_group(*args):
        sc.setLocalProperty("spark.jobGroup.id", None)
        original_log_failure(*args)

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with patch.object(owner, name, cancel_on_nth_call), patch.object(
            Store, "_log_failure", log_failure_outside_job_group
        ):
            yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


@contextmanager
def stop_at_call(owner, name: str, call: int = 1, afterwards: bool = False):
    """Raise ``InjectedFailure`` instead of a function's n-th call, or right after it if ``afterwards`` is set."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise InjectedFailure("stopped by the test")

    with patch.object(owner, name, fail_on_nth_call):
        yield
