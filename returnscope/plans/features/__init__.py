"""Jobs that build clean orders and point-in-time feature tables."""
