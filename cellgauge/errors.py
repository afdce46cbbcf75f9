"""Exception types raised by cellgauge."""


class CellgaugeError(Exception):
    """Base class for all cellgauge exceptions."""


class SourceError(CellgaugeError):
    """Raised when a required table, dataset or column is missing or has the wrong type."""


class CampaignError(CellgaugeError):
    """Raised when a campaign cannot be loaded or reported on in its current state."""

    def __init__(self, campaign: str, reason: str):
        super().__init__(f"campaign {campaign!r}: {reason}")
        self.campaign = campaign
        self.reason = reason
