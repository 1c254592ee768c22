"""Streaming forms of the command jobs and of the newest-request tracker."""
