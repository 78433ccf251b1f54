"""Records of pages leave a task in frames of bounded size."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from hoopcast.sources.html import _anchor_batches, _rows_batches


def test_records_of_many_pages_come_in_small_frames():
    html = "<table>" + "<tr><td>1</td></tr>" * 50 + "</table>" + '<a href="/x">x</a>' * 50
    batch = pd.DataFrame({"url": [f"https://mirror.test/{i}" for i in range(100)], "fetched_at": dt.datetime(2017, 4, 1), "html": html})
    for read, records in ((_rows_batches, 5100), (_anchor_batches, 5000)):
        sizes = [len(frame) for frame in read([batch])]
        assert sum(sizes) == records and max(sizes) <= 2000
