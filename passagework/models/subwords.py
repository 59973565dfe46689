"""Subword token counters loaded from a vocabulary file, which must be readable from every executor."""

from dataclasses import dataclass

from passagework.models.base import TokenCounter
from passagework.sources.filesystem import get_arrow_filesystem


@dataclass(frozen=True)
class SentencePieceCounter(TokenCounter):
    """Counts tokens using a SentencePiece model. Requires the `sentencepiece` package."""

    path: str

    def open(self):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=_read(self.path))
        return lambda texts: [len(processor.encode(text)) for text in texts]


@dataclass(frozen=True)
class TokenizerFileCounter(TokenCounter):
    """Counts tokens using a `tokenizer.json` file. Requires the `tokenizers` package."""

    path: str

    def open(self):
        import tokenizers

        tokenizer = tokenizers.Tokenizer.from_buffer(_read(self.path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
        ]


def _read(path: str) -> bytes:
    filesystem, resolved_path = get_arrow_filesystem(path)
    with filesystem.open_input_file(resolved_path) as stream:
        return stream.read()
