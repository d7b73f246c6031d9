"""A made-up search service that answers from a log of responses."""

from __future__ import annotations

import json
import os
import sys
import uuid

from pyspark import cloudpickle

from snapcat.sources.paged import PagedSearch

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RecordedTransport:
    """Attempt k of a page gets its k-th logged response, then none; each request leaves a file in ``asked``."""

    def __init__(self, options: dict):
        self.asked = options["asked"]
        self.log = {}
        for run, page, status, body in json.loads(options["log"]):
            self.log.setdefault((run, page), []).append((status, body))

    def fetch(self, run_id, page, attempt, params):
        with open(os.path.join(self.asked, f"{run_id}-{page}-{attempt}-{uuid.uuid4().hex}"), "w", encoding="utf-8") as out:
            json.dump(params, out)
        answers = self.log.get((run_id, page), [])
        return answers[attempt] if attempt < len(answers) else (0, None)


class RecordedSearch(PagedSearch):
    """The search format on recorded responses."""

    transport_class = RecordedTransport

    @classmethod
    def name(cls) -> str:
        return "recorded_search"
