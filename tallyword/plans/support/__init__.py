"""Jobs that apply text models to customer calls, tickets, chats and reviews."""
