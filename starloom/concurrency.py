"""Running independent Spark jobs at the same time.

Writing the seven tables of a batch is seven independent jobs over the same
persisted input. Submitting them from a few threads lets Spark's scheduler
overlap them, so small tables do not wait behind the fact table and the
cluster stays busy while one job finishes its last tasks. The caller waits
for all of them; the first failure is raised.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

MAX_CONCURRENT_JOBS = 8


def run_all(actions: list[Callable[[], None]], max_workers: int = MAX_CONCURRENT_JOBS) -> None:
    if len(actions) <= 1:
        for action in actions:
            action()
        return
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        for future in [pool.submit(a) for a in actions]:
            future.result()
