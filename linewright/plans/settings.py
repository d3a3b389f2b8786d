"""Validate a job's settings before it reads or writes any data."""


class MissingSettingError(ValueError):
    """Raised when a required job setting is missing or blank."""


def require_settings(**settings: str | None) -> None:
    """Raise `MissingSettingError` listing all missing or blank settings, if there are any."""
    missing = [name for name, value in settings.items() if not str(value or "").strip()]
    if missing:
        raise MissingSettingError(f"missing settings: {', '.join(missing)}")
