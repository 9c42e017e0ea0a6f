"""A small hand-worked fixture of view and like records.

All rows are made up for the tests.  Times are seconds after
2024-01-01 00:00:00 UTC; every record sits in partition 0 with key str(_id).
"""

import datetime as dt
import json

from reelpulse import schemas

EPOCH = dt.datetime(2024, 1, 1)

# (seq, seconds, _id, title, view_category)
VIEWS = [
    (1, 0, 1, "Alpha", "start_only"),
    (2, 10, 1, "Alpha", "half"),
    (3, 59.999, 1, "Alpha", "full"),
    (4, 60, 1, "Alpha", "full"),
    (5, 100, 2, "Beta", "half"),
    (6, 110, 3, "Beta", "full"),
    (7, 200, 4, "Gamma", "trailer"),
    (8, 299.999, 1, "Alpha", "half"),
    (9, 300, 1, "Alpha", "full"),
    (10, 365, 1, "Alpha II", "start_only"),
]

# (seq, seconds, _id, score)
LIKES = [
    (1, 5, 1, 4.0),
    (2, 40, 1, 1.0),
    (3, 70, 2, 5.0),
    (4, 130.001, 2, 0.5),
    (5, 140, 3, 2.0),
    (6, 200, 4, 3.5),
    (7, 210, 9, 5.0),
]


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def view_rows(views=VIEWS, partition=0):
    return [(str(i), json.dumps({"_id": i, "title": t, "adult": False, "view_category": c}),
             at(s), partition, seq) for seq, s, i, t, c in views]


def like_rows(likes=LIKES, partition=0):
    return [(str(i), json.dumps({"_id": i, "score": sc}), at(s), partition, seq)
            for seq, s, i, sc in likes]


def records(spark, rows):
    return spark.createDataFrame(rows, schemas.RECORD)
