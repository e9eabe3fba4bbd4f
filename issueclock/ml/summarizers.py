"""Summarisation models for issue bodies and their generation settings.

A summariser is a small picklable object. Its ``load`` runs once per task, on the executor, and
returns a function that maps a batch of prompts to their summaries.
"""

import re
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ModelUnavailable(RuntimeError):
    """Raised when a summariser's dependencies or weights are missing."""


@dataclass(frozen=True)
class GenerationSettings:
    """Prompt prefix, token limits and beam search options passed to every model."""

    prefix: str = "summarize: "
    max_input_tokens: int = 512
    min_output_tokens: int = 30
    max_output_tokens: int = 150
    beams: int = 4
    length_penalty: float = 2.0
    early_stopping: bool = True


class Summary(NamedTuple):
    text: str
    truncated: bool


Generate = Callable[[Sequence[str]], Sequence[Summary]]


class Summarizer(Protocol):
    name: str

    def load(self, settings: GenerationSettings) -> Generate: ...


@dataclass(frozen=True)
class T5Summarizer:
    """A pretrained T5 checkpoint, loaded by name or path. Executors need transformers and torch."""

    name: str = "t5-small"
    device: str = "cpu"

    def load(self, settings: GenerationSettings) -> Generate:
        from transformers import AutoModelForSeq2SeqLM, AutoTokenizer

        tokenizer = AutoTokenizer.from_pretrained(self.name)
        model = AutoModelForSeq2SeqLM.from_pretrained(self.name).to(self.device)

        def generate(prompts: Sequence[str]) -> list[Summary]:
            inputs = tokenizer(
                list(prompts),
                padding=True,
                truncation=True,
                max_length=settings.max_input_tokens,
                return_tensors="pt",
            )
            output_ids = model.generate(
                **inputs.to(self.device),
                min_length=settings.min_output_tokens,
                max_length=settings.max_output_tokens,
                num_beams=settings.beams,
                length_penalty=settings.length_penalty,
                early_stopping=settings.early_stopping,
            )
            texts = tokenizer.batch_decode(output_ids, skip_special_tokens=True)
            return [
                Summary(text, bool(encoding.overflowing))
                for text, encoding in zip(texts, inputs.encodings, strict=True)
            ]

        return generate


@dataclass(frozen=True)
class LeadingWords:
    """A stub summariser that returns the first words after the prefix. Needs no model weights."""

    name: str = "leading-words"

    def load(self, settings: GenerationSettings) -> Generate:
        word_pattern = re.compile(r"[^ \t\r\n]+")
        start = len(word_pattern.findall(settings.prefix))
        stop = min(start + settings.max_output_tokens, settings.max_input_tokens)

        def generate(prompts: Sequence[str]) -> list[Summary]:
            return [
                Summary(
                    " ".join(words[start:stop]), len(words) > settings.max_input_tokens
                )
                for words in map(word_pattern.findall, prompts)
            ]

        return generate


def require_t5(name: str = T5Summarizer.name) -> T5Summarizer:
    """Return a T5 summariser after checking that it loads, so a job fails before writing output."""
    summarizer = T5Summarizer(name)
    try:
        summarizer.load(GenerationSettings())
    except (ImportError, OSError) as error:
        raise ModelUnavailable(
            f"{name} needs transformers, torch and its weights: {error}"
        ) from error
    return summarizer
