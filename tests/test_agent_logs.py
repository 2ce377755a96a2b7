"""Log files that grow between runs, cut at any byte (made-up log lines)."""

from __future__ import annotations

import hashlib
import os
import random

from fleetbridge.sources.audit import audit_events
from fleetbridge.streaming.agent_logs import follow_agent_logs

LINES = ["10:00:00^A1^D1^send^pending commands: 3", "10:00:05^A1^D1^send^ERROR: naïve ^ 漢字", "  goes on here", "",
         "and on", "11:00:00^A1^D1^wait^wait seconds: 9 reply X"]


def test_every_appended_line_is_loaded_once(spark, scratch_dir):
    rng = random.Random(7)
    contents = {f"logs/A1/D{k}/00/2024010{k + 1}.txt": "".join(
        line + "\n" for line in rng.choices(LINES, k=12)).encode() + b"unfinished" for k in range(4)}
    for run in range(4):
        for path, content in contents.items():
            os.makedirs(os.path.dirname(f"{scratch_dir}/in/{path}"), exist_ok=True)
            end = len(content) if run == 3 else rng.randrange(len(content) * run // 3, len(content) * (run + 1) // 3)
            with open(f"{scratch_dir}/in/{path}", "wb") as file:
                file.write(content[:end])
        logs = follow_agent_logs(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    whole = [(path, k, line) for path, content in contents.items()
             for k, line in enumerate(content.decode().split("\n")[:-1], 1)]
    expected = audit_events(spark.createDataFrame(whole, "file_path string, line_no long, line string"))
    assert sorted(map(str, logs.events.read().drop("batch_id").collect())) == sorted(map(str, expected.collect()))
    for r in logs.summary().collect():
        content = contents[r.file_path].removesuffix(b"unfinished")
        assert (r.lines, r.bytes, r.sha256) == (12, len(content), hashlib.sha256(content).hexdigest())
    before = logs.lines.read().count()
    logs = follow_agent_logs(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    assert logs.lines.read().count() == before == len(whole)
