"""Output tables and exports, and the steps that load them safely."""
