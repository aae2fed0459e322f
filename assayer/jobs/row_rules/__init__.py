"""Row-level rules that validate each row independently."""
