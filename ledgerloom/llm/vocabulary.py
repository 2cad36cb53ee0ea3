"""SentencePiece vocabulary loading and the storage format for token ids."""

import os
from dataclasses import dataclass
from typing import Self

from sentencepiece import SentencePieceProcessor

# Token ids are serialized as little-endian unsigned 32-bit integers in binary values, which trainers memory-map.
ID_TYPE = "<u4"
ID_BYTES = 4

# SentencePiece encodes a space as this character.
SPACE_MARK = "▁"


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return a tokenizer file's path in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


@dataclass(frozen=True)
class Vocabulary:
    """A model's vocabulary as plain data (roughly a megabyte), serialized with the tasks that need it.

    ``pieces`` maps the text of each non-special piece, with spaces restored, to its id. ``byte_ids`` holds
    the 256 byte-fallback ids, used for out-of-vocabulary characters.
    """

    pieces: dict[str, int]
    scores: list[float]
    byte_ids: list[int]
    control_ids: list[int]
    unknown_id: int
    unknown_text: str
    begin_id: int
    end_id: int

    @classmethod
    def load(cls, model_path: str) -> Self:
        """Load the vocabulary from a model file. The file only needs to exist on the driver."""
        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{model_path} has no byte fallback")
        control_ids = list(filter(model.is_control, ids))
        special_ids = {*byte_ids, *control_ids, model.unk_id()}
        return cls(
            pieces={
                model.id_to_piece(id_).replace(SPACE_MARK, " "): id_
                for id_ in ids
                if id_ not in special_ids
            },
            scores=list(map(model.get_score, ids)),
            byte_ids=byte_ids,
            control_ids=control_ids,
            unknown_id=model.unk_id(),
            unknown_text=model.decode([model.unk_id()]),
            begin_id=model.bos_id(),
            end_id=model.eos_id(),
        )
