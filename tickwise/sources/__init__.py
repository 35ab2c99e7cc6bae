"""Inputs: base tables with declared schemas (``tables``), landed API
responses to typed rows (``snapshots``), CSV seeds (``seeds``), the market
API fetch on executors (``market_api``) and JDBC access (``jdbc``)."""
