"""Checkpoint the current load's settings and progress in the output directory."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from registrum.files import HadoopFileSystem
from registrum.model.calendar import AS_OF
from registrum.model.delivery import PROGRAM_TEACHER_PRICE, STAGES
from registrum.sources.store import Store


@dataclass(frozen=True)
class LoadSettings:
    """Configuration for a load.

    With `strict`, any rejected record fails its stage; with `strict_quotes`, malformed quoting
    does. `trace_lines` also publishes the outcome of every input line.
    """

    csv_dir: str
    strict: bool = False
    as_of: datetime = AS_OF
    program_teacher_price: Decimal = PROGRAM_TEACHER_PRICE
    strict_quotes: bool = False
    trace_lines: bool = False


class DeliveryChanged(ValueError):
    """Raised when an interrupted load cannot resume because already loaded files have changed."""


class LoadProgress:
    """Track one run of a load. `fingerprints` maps each file kind to its content fingerprint.

    A run resumes the checkpointed load of its CSV directory if that load is incomplete, so a bad
    file can be fixed in place unless its stage has finished. Once the load is complete, any content
    change causes the directory to be treated as a new delivery.
    """

    def __init__(
        self,
        store: Store,
        settings: LoadSettings,
        fingerprints: Mapping[str, str],
        reset: bool = False,
    ):
        self.store = store
        csv_dir = HadoopFileSystem(store.spark, str(settings.csv_dir)).absolute(
            str(settings.csv_dir)
        )
        is_same_dir = not reset and store.marks.get("delivery") == csv_dir
        is_resuming = is_same_dir and self._can_continue(fingerprints)
        self.run = store.marks["run"] + 1 if is_resuming else 1
        metadata = {
            "delivery": csv_dir,
            "fingerprints": dict(fingerprints),
            "strict": settings.strict,
            "as_of": settings.as_of.isoformat(),
            "program_teacher_price": str(settings.program_teacher_price),
            "strict_quotes": settings.strict_quotes,
            "trace_lines": settings.trace_lines,
            "run": self.run,
            "finished": read_finished_stages(store) if is_resuming else {},
        }
        store.publish(marks=metadata, reset=reset)

    def is_pending(self, stage: int | str) -> bool:
        return str(stage) not in read_finished_stages(self.store)

    def finishing(self, stage: int | str) -> dict:
        """Return the metadata that marks a stage as finished, to publish with its tables."""
        return {"finished": {**read_finished_stages(self.store), str(stage): self.run}}

    def _can_continue(self, fingerprints: Mapping[str, str]) -> bool:
        stored_fingerprints = self.store.marks["fingerprints"]
        loaded = [
            kind.name for n in STAGES if not self.is_pending(n) for kind in STAGES[n]
        ]
        changed = [
            name
            for name in loaded
            if fingerprints.get(name) != stored_fingerprints.get(name)
        ]
        if changed and any(map(self.is_pending, STAGES)):
            raise DeliveryChanged(
                f"the {', '.join(changed)} files have changed since they were loaded; restore them"
                " and deliver the changes once the load has finished, or start again with a reset"
            )
        return not changed


def read_finished_stages(store: Store) -> dict[str, int]:
    """Map each finished stage of the checkpointed load to the run that published it."""
    return store.marks.get("finished", {})


def read_load_settings(store: Store) -> LoadSettings:
    """Return the settings of the store's most recently started load."""
    if "delivery" not in store.marks:
        raise ValueError(f"no load was started in {store.root}")
    return LoadSettings(
        csv_dir=store.marks["delivery"],
        strict=store.marks["strict"],
        as_of=datetime.fromisoformat(store.marks["as_of"]),
        program_teacher_price=Decimal(store.marks["program_teacher_price"]),
        strict_quotes=store.marks["strict_quotes"],
        trace_lines=store.marks["trace_lines"],
    )
