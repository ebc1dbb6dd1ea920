"""Enforce a global calls-per-second rate limit across tasks without coordination between them."""

import time

# Bucket capacity as a fraction of the per-second limit.
_BURST = 0.1


class TokenBucket:
    """Rate limiter that allows at most `calls_per_second` calls, rounded up, in any one-second window.

    The bucket starts empty, so a new task cannot burst on top of the calls its predecessor has just made.
    """

    def __init__(self, calls_per_second: float):
        self.capacity = max(1, int(_BURST * calls_per_second))
        self._rate = (1 - _BURST) * calls_per_second
        self._empty_at = time.monotonic()

    def take(self, num_tokens: int) -> None:
        """Block until `num_tokens` tokens are available and consume them. `num_tokens` must not exceed `capacity`."""
        now = time.monotonic()
        self._empty_at = (
            max(self._empty_at, now - self.capacity / self._rate)
            + num_tokens / self._rate
        )
        time.sleep(max(0.0, self._empty_at - now))


def rate_limited_task_count(calls_per_second: float, max_tasks: int) -> int:
    """Return how many tasks, up to `max_tasks`, can share the limit while each one's burst still fits a whole call."""
    return max(1, min(max_tasks, int(_BURST * calls_per_second)))
