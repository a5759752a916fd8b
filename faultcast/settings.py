"""Job settings and their defaults. A YAML file can override any of them."""

from collections.abc import Mapping
from dataclasses import dataclass, is_dataclass, replace
from typing import Any

import yaml

from faultcast.operators.grid import WindowGrid


@dataclass(frozen=True)
class IngestSettings:
    """``multiline`` lists the CSV feeds that may contain quoted newlines. Other feeds have one record per line."""

    device_column_names: tuple[str, ...] = ()
    multiline: tuple[str, ...] = ("outages", "sites")
    seed: int = 7


@dataclass(frozen=True)
class LabelSettings:
    """``strict_loss`` requires a window's packet loss to strictly exceed the threshold, for near-lossless networks."""

    strict_loss: bool = False


@dataclass(frozen=True)
class SplitShares:
    """Fractions of the distinct window timestamps assigned to the test (most recent) and validation sets."""

    test: float = 0.3
    validation: float = 0.2

    def __post_init__(self):
        if min(self.test, self.validation) < 0 or self.test + self.validation >= 1:
            raise ValueError(f"the shares must leave something to train on: {self}")


@dataclass(frozen=True)
class Schedule:
    """Training schedule: run up to ``epochs``, stopping early after ``patience`` consecutive non-improving epochs.

    ``shards`` train in parallel and are averaged every ``mix_every`` steps. Unless set, the shard count and the
    ``block_momentum`` of the averaged update are derived from the data; see :mod:`faultcast.models.mixing`.
    """

    learning_rate: float = 0.001
    batch_size: int = 1024
    epochs: int = 10
    patience: int = 3
    seed: int = 7
    shards: int | None = None
    mix_every: int = 128
    block_momentum: float | None = None

    def __post_init__(self):
        counts = (
            self.batch_size,
            self.epochs,
            self.patience,
            self.mix_every,
            1 if self.shards is None else self.shards,
        )
        if min(self.learning_rate, *counts) <= 0:
            raise ValueError(
                f"the learning rate and all counts must be positive: {self}"
            )
        if not 0 <= (self.block_momentum or 0) < 1:
            raise ValueError(
                f"the block momentum must be at least 0 and less than 1: {self}"
            )


@dataclass(frozen=True)
class ClassifierSettings:
    hidden: tuple[int, ...] = (256, 128)
    dropout: float = 0.2
    split: SplitShares = SplitShares()
    schedule: Schedule = Schedule()


@dataclass(frozen=True)
class AutoencoderSettings:
    hidden: tuple[int, ...] = (128, 64)
    latent: int = 16
    split: SplitShares = SplitShares(test=0.2, validation=0.2)
    schedule: Schedule = Schedule()


@dataclass(frozen=True)
class Settings:
    ingest: IngestSettings = IngestSettings()
    window: WindowGrid = WindowGrid()
    labels: LabelSettings = LabelSettings()
    classifier: ClassifierSettings = ClassifierSettings()
    autoencoder: AutoencoderSettings = AutoencoderSettings()

    @classmethod
    def from_yaml(cls, text: str) -> "Settings":
        return _apply_overrides(cls(), yaml.safe_load(text) or {})


def _apply_overrides(settings: Any, overrides: Mapping[str, Any]) -> Any:
    changes = {}
    for name, value in overrides.items():
        if name not in vars(settings):
            raise ValueError(
                f"unknown setting {name!r}; expected one of: {', '.join(vars(settings))}"
            )
        if is_dataclass(getattr(settings, name)):
            value = _apply_overrides(getattr(settings, name), value)
        changes[name] = tuple(value) if isinstance(value, list) else value
    return replace(settings, **changes)
