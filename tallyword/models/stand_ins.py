"""Stub completion models. Responses are simple functions of the prompt, so data flow can be verified."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import md5

import pyarrow as pa
import pyarrow.compute as pc

from tallyword.functions.text import tokenize_words
from tallyword.functions.word_batch import as_strings
from tallyword.models.chat import (
    ChatModel,
    Message,
    Options,
    PromptRejectedError,
    ThrottledError,
    last_user_message,
)
from tallyword.models.summary import select_top_sentences

# Separates an instruction from its input text.
END_OF_INSTRUCTION = "\n---\n"

_SENTENCE = re.compile(r"[^.!?\n]+[.!?]?")


@dataclass(frozen=True)
class FirstWordsModel(ChatModel):
    """Replies with the first `max_tokens` words of the user's message, defaulting to `length` words."""

    length: int

    def reply(self, messages: Sequence[Message], options: Options) -> str:
        length = options.max_tokens or self.length
        # bytes.split() splits on ASCII whitespace only.
        return b" ".join(
            last_user_message(messages).encode().split(maxsplit=length)[:length]
        ).decode()


@dataclass(frozen=True)
class LastWordsModel(ChatModel):
    """Replies with the last `length` words of the user's message."""

    length: int

    def reply(self, messages: Sequence[Message], options: Options) -> str:
        return b" ".join(
            last_user_message(messages)
            .encode()
            .rsplit(maxsplit=self.length)[-self.length :]
        ).decode()


@dataclass(frozen=True)
class LimitedContextModel(FirstWordsModel):
    """Like FirstWordsModel, but fails on messages that are blank or too long, as hosted models do."""

    max_characters: int = 4096

    def reply(self, messages: Sequence[Message], options: Options) -> str:
        if len(last_user_message(messages)) > self.max_characters:
            raise ValueError(
                f"the message is longer than {self.max_characters} characters"
            )
        if not (reply := super().reply(messages, options)):
            raise ValueError("the message has no words")
        return reply


@dataclass(frozen=True)
class ThrottlingModel(FirstWordsModel):
    """Like FirstWordsModel, but rejects blank messages and throttles about one in seven on their first few attempts."""

    def reply(self, messages: Sequence[Message], options: Options) -> str:
        if not (reply := super().reply(messages, options)):
            raise PromptRejectedError("the message has no words")
        throttled_attempts = (
            md5(last_user_message(messages).encode(), usedforsecurity=False).digest()[0]
            % 64
        )
        if options.attempt <= throttled_attempts < 10:
            raise ThrottledError("too many requests")
        return reply


@dataclass(frozen=True)
class KeySentencesModel(ChatModel):
    """Replies with the top `limit` lines of the user's message, ranked by mean word frequency within the message."""

    limit: int

    def reply(self, messages: Sequence[Message], options: Options) -> str:
        return self.reply_to_all([messages], options)[0]

    def reply_to_all(
        self, chats: Sequence[Sequence[Message]], options: Options
    ) -> list[str]:
        lines = pc.split_pattern(
            pa.array(map(last_user_message, chats), pa.string()), "\n"
        )
        return as_strings(
            pc.binary_join(
                select_top_sentences(lines, self.limit, count_wordless=True)[1], "\n"
            )
        )


class EchoModel(ChatModel):
    """Replies with the user's message."""

    def reply(self, messages: Sequence[Message], options: Options) -> str:
        return last_user_message(messages)


class ContinuationModel(ChatModel):
    """Replies with the text after the instruction, followed by a newline."""

    def reply(self, messages: Sequence[Message], options: Options) -> str:
        return last_user_message(messages).partition(END_OF_INSTRUCTION)[2] + "\n"


class RuleBasedFollowUpModel(ChatModel):
    """Classifies whether a call needs follow-up. Like a real model, it does not always follow the requested format."""

    def reply(self, messages: Sequence[Message], options: Options) -> str:
        transcript = last_user_message(messages).lower()
        if "tomorrow" in transcript or "stays open" in transcript:
            return "YES"
        return "No" if "done" in transcript else "Maybe"


class BestExcerptModel(ChatModel):
    """Answers a retrieval prompt with the context sentence that has the highest word overlap with the question."""

    def reply(self, messages: Sequence[Message], options: Options) -> str:
        _, question, *context, _ = last_user_message(messages).split("\n\n")
        query_words = set(tokenize_words(question.partition("\n")[2]))
        sentences = _SENTENCE.findall("\n".join(context).lstrip().partition("\n")[2])
        best = max(
            sentences,
            key=lambda sentence: len(
                query_words.intersection(tokenize_words(sentence))
            ),
            default="",
        )
        return best.strip() or "The excerpts do not say."


STUB_MODELS = {
    "first-words": FirstWordsModel(50),
    "last-words": LastWordsModel(20),
    "brief": FirstWordsModel(10),
    "small": FirstWordsModel(12),
    "tuned": FirstWordsModel(32),
    "large": FirstWordsModel(100),
    "stand-in": LimitedContextModel(10),
    "busy": ThrottlingModel(10),
    "key-sentences": KeySentencesModel(3),
    "echo": EchoModel(),
    "continuation": ContinuationModel(),
    "follow-up-rules": RuleBasedFollowUpModel(),
    "best-excerpt": BestExcerptModel(),
}
