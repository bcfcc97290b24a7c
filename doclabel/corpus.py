"""Column mapping for document classification datasets."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Corpus:
    """Column names of a document table.

    Attributes:
        id_col: Document identifier, which also determines the train/test assignment.
        label_col: Target class; null for an unlabelled document.
        text_cols: Text columns used as model input, in concatenation order.
        context_cols: Passthrough columns for reports; never used as features.
    """

    id_col: str
    label_col: str
    text_cols: tuple[str, ...]
    context_cols: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """All columns required for classification."""
        return [self.id_col, *self.context_cols, self.label_col, *self.text_cols]
