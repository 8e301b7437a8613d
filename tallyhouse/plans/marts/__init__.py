"""The daily activity mart, the user dimension and their refresh jobs."""
