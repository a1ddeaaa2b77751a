"""Sinks: the vocabulary file, the running total in complete mode, and channel publishing."""

import glob
import json
import os
import sys

from pyspark import cloudpickle

from conftest import data_dir
from jobpulse.plans.context import FeedData
from jobpulse.sources.vocabulary import write_vocabulary_file


def test_vocabulary_file_round_trip(spark, scratch):
    d = FeedData(spark, data_dir("sf0.001"))
    path = os.path.join(scratch, "vocab")
    first = write_vocabulary_file(d.vocab, path)
    second = write_vocabulary_file(d.vocab, path)
    assert first < second and glob.glob(os.path.join(first, "part-*"))
    files = glob.glob(os.path.join(second, "part-*"))
    assert len(files) == 1
    with open(files[0]) as fh:
        obj = json.loads(fh.read())
    pairs = {(r.cluster, r.term) for r in d.vocab.collect()}
    assert {(c, t) for c, terms in obj.items() for t in terms} == pairs
    assert list(obj) == sorted(obj)


# Python workers cannot import this test module, so its publisher travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FilePublisher:
    """Test publisher: appends each message to a file per channel (one client per partition)."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self):
        folder = self.folder

        def send(channel, messages):
            with open(os.path.join(folder, f"{channel}.{os.getpid()}.{id(messages)}"), "a") as fh:
                for m in messages:
                    fh.write(m.replace("\n", "\\n") + "\n")
        return send
