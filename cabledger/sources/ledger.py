"""Track which revision of each month is loaded in the trips table, across runs."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from cabledger.months import Month
from cabledger.operators.conform import create_literal_df
from cabledger.sources.files import Location
from cabledger.sources.landing import LandedFile, get_latest_revisions


class LoadLedger:
    """A small JSON file recording each month's revision and whether its load finished."""

    def __init__(self, path: Location):
        self._note = path

    def due(self, candidates: Iterable[LandedFile]) -> list[LandedFile]:
        """Return each month's latest candidate, unless it is already loaded or superseded."""
        entries = self._note.read_note()

        def needs_load(file: LandedFile) -> bool:
            entry = entries.get(str(file.month))
            if entry is None:
                return True
            recorded = LandedFile(file.month, entry["revision"])
            return file.recency > recorded.recency or (
                file == recorded and not entry["finished"]
            )

        return [
            file
            for file in get_latest_revisions(candidates).values()
            if needs_load(file)
        ]

    def loaded(self) -> list[LandedFile]:
        """Return the files that finished loading."""
        return [
            LandedFile(Month.parse(month), entry["revision"])
            for month, entry in sorted(self._note.read_note().items())
            if entry["finished"]
        ]

    def editions(self) -> DataFrame:
        """Return the entries as a DataFrame of ``file_month``, ``revision`` and ``finished``."""
        rows = [
            {"file_month": month, **entry}
            for month, entry in self._note.read_note().items()
        ]
        schema = {"file_month": "string", "revision": "int", "finished": "boolean"}
        return create_literal_df(self._note.spark, rows, schema)

    @contextmanager
    def loading(self, files: Sequence[LandedFile]) -> Iterator[None]:
        """Mark ``files`` as unfinished on entry, and as finished if the block succeeds."""
        self.record(files, finished=False)
        yield
        self.record(files, finished=True)

    def record(self, files: Iterable[LandedFile], finished: bool) -> None:
        """Record ``files`` as the current revisions of their months."""
        entries = self._note.read_note()
        for file in files:
            entries[str(file.month)] = {"revision": file.revision, "finished": finished}
        self._note.write_note(entries)

    def forget(self, month: Month) -> None:
        """Remove a month's entry, so that any of its revisions can be loaded again."""
        entries = self._note.read_note()
        if entries.pop(str(month), None):
            self._note.write_note(entries)
