"""The completion model interface and its request options."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from typing import TypedDict

ROLES = ("system", "user", "assistant")


class ThrottledError(Exception):
    """The provider is temporarily busy or unreachable. The call is retried after at least `retry_after` seconds."""

    def __init__(self, message: str = "", retry_after: float = 0):
        super().__init__(message)
        self.retry_after = retry_after


class PromptRejectedError(Exception):
    """The provider permanently rejected this prompt. It is never retried, even in later runs."""


class Message(TypedDict):
    """One turn of a chat."""

    role: str
    content: str


@dataclass(frozen=True)
class Options:
    """Settings for a model call. Those left as None use the model's defaults.

    `attempt` is metadata rather than a setting: the 1-based attempt number for this prompt, counted across all runs.
    """

    temperature: float | None = None
    top_p: float | None = None
    max_tokens: int | None = None
    guardrails: bool = False
    attempt: int = field(default=1, compare=False)

    def __post_init__(self):
        for name in ("temperature", "top_p"):
            value = getattr(self, name)
            if value is not None and not (
                type(value) in (int, float) and 0 <= value <= 1
            ):
                raise ValueError(f"{name} must be a number from 0 to 1, not {value!r}")
        if self.max_tokens is not None and not (
            type(self.max_tokens) is int and self.max_tokens > 0
        ):
            raise ValueError(
                f"max_tokens must be a positive integer, not {self.max_tokens!r}"
            )
        if not isinstance(self.guardrails, bool):
            raise ValueError(
                f"guardrails must be True or False, not {self.guardrails!r}"
            )

    @classmethod
    def of(cls, settings: Mapping[str, object]) -> "Options":
        """Build options from a plain mapping, such as one read from a configuration file."""
        if unknown := set(settings) - set(cls().settings):
            raise ValueError(f"unknown options: {sorted(unknown)}")
        return cls(**settings)

    @property
    def settings(self) -> dict[str, object]:
        """The settings that affect the reply, keyed by name."""
        return {
            option.name: getattr(self, option.name)
            for option in fields(self)
            if option.compare
        }

    @property
    def samples(self) -> bool:
        """Whether sampling is enabled, so identical prompts are expected to get different replies."""
        return bool(self.temperature)


class ChatModel(ABC):
    """A completion model. It is pickled and sent to the executors, so open connections and load weights lazily."""

    @abstractmethod
    def reply(self, messages: Sequence[Message], options: Options) -> str:
        """Return the next chat turn. Raise ThrottledError, PromptRejectedError or any other exception on failure."""

    def reply_to_all(
        self, chats: Sequence[Sequence[Message]], options: Options
    ) -> list[str | Exception]:
        """Return a reply or an exception for each chat. Override this to batch calls or run them concurrently."""
        return [self.attempt(messages, options) for messages in chats]

    def attempt(self, messages: Sequence[Message], options: Options) -> str | Exception:
        """Call `reply` and return its result, or the exception it raised."""
        try:
            return self.reply(messages, options)
        except Exception as error:
            return error


def last_user_message(messages: Sequence[Message]) -> str:
    """Return the content of the most recent user message."""
    return next(
        message["content"]
        for message in reversed(messages)
        if message["role"] == "user"
    )
