"""DataFrame-to-DataFrame operators over readings, inventory, stations and distances."""
