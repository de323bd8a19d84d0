"""Configuration for the monitoring rules."""

from dataclasses import dataclass
from datetime import timedelta


@dataclass(frozen=True)
class MonitorSettings:
    """Thresholds and name filters. Values at a threshold pass; ``*_words`` match as substrings."""

    min_temperature: float = -10.0
    max_temperature: float = 60.0
    max_co2: float = 5000.0
    min_alarm_code: float = 1.0

    temperature_words: tuple[str, ...] = ("Temperature",)
    co2_words: tuple[str, ...] = ("CO2",)
    alarm_code_words: tuple[str, ...] = ("Alarms",)
    device_temperature_names: tuple[str, ...] = ("temperature",)
    control_words: tuple[str, ...] = ("Emergency_stop", "Reboot", "Rebirth")
    hardware_words: tuple[str, ...] = ("Hardware",)
    critical_words: tuple[str, ...] = ("Emergency_stop", "Reboot", "shutdown")

    check_interval: timedelta = timedelta(minutes=1)
    max_commands: int = 10
    max_data_messages: int = 1000

    # A node death with less uptime than this is unexpected.
    min_uptime: timedelta = timedelta(minutes=5)
    # A node birth is stale at or above this age, the first that exceeds 60 whole minutes.
    stale_age: timedelta = timedelta(minutes=61)

    @property
    def node_limit_words(self) -> tuple[str, ...]:
        """The keywords that identify node metrics subject to a threshold."""
        return (*self.temperature_words, *self.co2_words, *self.alarm_code_words)


DEFAULTS = MonitorSettings()
