"""Writers: warehouse appends, outboxes and delivery."""
