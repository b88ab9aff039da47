"""DataFrame -> DataFrame operators used by the jobs in ``larkspur.plans``."""
